"""The ridership cube on a small invented table."""

from itertools import product

from dockwise.operators.cube import ridership_cube

SCHEMA = "record_id string, file_month string, user_type int, ageRange int, idunplug_station int, user_day_code string"


def test_all_levels_and_no_multiplied_rows_are_shuffled(spark):
    rows = [(f"r{i}", f"20190{1 + i % 3}", i % 2, (None, 3, 4)[i // 2 % 3], i // 5 % 4, f"code{i * i % 11}") for i in range(150)]
    movements = spark.createDataFrame(rows + rows[:20], SCHEMA)
    expected = {}
    for (_, *values, code), level in product(rows, range(16)):
        key = (level, *[None if level & part else v for part, v in zip((8, 4, 2, 1), values)])
        trips, codes = expected.get(key, (0, set()))
        expected[key] = trips + 1, codes | {code}
    cube = ridership_cube(movements)
    assert {tuple(r)[:5]: tuple(r)[5:] for r in cube.collect()} == {k: (n, len(codes)) for k, (n, codes) in expected.items()}
    # Rider-days are told apart before the rows are repeated for each level.
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
