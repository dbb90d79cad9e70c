from dockflow.cli import main

main()
