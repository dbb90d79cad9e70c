import pytest

from dockflow.llm.queries import vocabulary_path

SENTENCE = "the quick brown fox jumps over the lazy dog while seven wizards boil a black cauldron of thick green soup "
# Made-up texts: near and exact copies, blanks, very long and very short ones, and letters beyond ASCII.
TEXTS = [SENTENCE * 2 + "and then they sleep", SENTENCE * 2 + "and then they wake", SENTENCE * 2 + "and then they sleep",
         "", None, " \t\n ", "one", "One two", "one two three", "Ça va très bien à l'école, señor Müßig! 😀", "word " * 30_000,
         " ".join(f"w{k}" for k in range(40_000)), " ".join(f"w{k}" for k in range(1, 40_001)), "?!", "ONE\x0bTWO three"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with extra columns, two of which clash with names the operators use."""
    rows = [(3 * k, t, [None, "en", "fr"][k % 3], None if k % 4 == 0 else f"s{k % 2}", len(t or ""), k, "x")
            for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, part int, `count` string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabulary():
    return vocabulary_path()
