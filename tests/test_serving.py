from dockflow.operators import serving as SV


def state(spark):
    """A small current state made up for the test, with a repeated name and a null name."""
    rows = [(0, 5, 2, "Gare", 3, 7, 50.1, 4.3), (0, 5, 0, "Abbaye", 1, 9, 50.2, 4.4), (1, 9, 1, "Gare", 0, 10, None, None),
            (1, 9, 0, None, 2, 2, 50.3, 4.5), (0, 5, 1, "gare", 5, 5, 50.4, 4.6)]
    return spark.createDataFrame(rows, "partition int, offset bigint, pos int, name string, available_bikes int, "
                                       "available_bike_stands int, lat double, lng double")


def test_directory_positions(spark):
    got = sorted((r.position, r.name) for r in SV.station_directory(state(spark)).collect())
    assert [p for p, _ in got] == [1, 2, 3, 4, 5]
    assert [n for _, n in got] == ["Abbaye", "Gare", "Gare", "gare", None]


def test_location_and_availability_take_first_match(spark):
    s = state(spark)
    assert [tuple(r) for r in SV.station_location(s, "Gare").collect()] == [(50.1, 4.3)]
    assert [tuple(r) for r in SV.station_availability(s, "Gare").collect()] == [(3, 7)]
    assert SV.station_location(s, "GARE").count() == 0
    assert SV.station_location(s, "🔍").count() == 0
    assert SV.station_availability(s, None).count() == 0


def test_serving_view_marker(spark):
    rows = SV.serving_view(state(spark), "https://example.org/m.png").collect()
    assert len(rows) == 5
    assert {(r.icon_data.width, r.icon_data.height, r.icon_data.anchorY) for r in rows} == {(128, 128, 128)}
    assert {r.lon for r in rows if r.name == "Abbaye"} == {4.4}
