"""Small invented trip and snapshot tables with known answers (made up for the tests)."""

MOVEMENT_SCHEMA = (
    "record_id string, line_no bigint, file_month string, user_type int, user_day_code string, "
    "idunplug_station int, idunplug_base int, idplug_station int, idplug_base int, travel_time bigint, "
    "ageRange int, unplug_hourTime string, zip_code string"
)

# (month, user_type, code, origin, dest, seconds, ageRange, time text)
_TRIPS = [
    ("201901", 1, "A", 5, 2, 600, 4, "2019-01-01T00:00:00.000+0100"),
    ("201901", 1, "B", 57, 43, 1800, 4, "2019-01-01T08:00:00.000+0100"),
    ("201901", 1, "A", 2, 34, 1801, 4, "2019-01-01T18:00:00.000+0100"),
    ("201901", 1, "B", 34, 57, 3600, 4, "2019-01-01T07:00:00.000+0100"),
    ("201901", 1, "C", 5, 34, 300, 0, "2019-01-02T08:00:00.000+0100"),
    ("201901", 1, "C", 82, 83, 3601, 0, "2019-01-02T09:00:00.000+0100"),
    ("201901", 1, "C", 83, 82, 420, 0, "2019-01-02T09:00:00.000+0100"),
    ("201901", 1, "C", 57, 5, 500, 0, "2019-01-02T20:00:00.000+0100"),
    ("201901", 1, "D", 5, 2, 700, 0, "2019-01-02T08:00:00.000+0100"),
    ("201901", 1, "D", 57, 43, 800, 0, "2019-01-02T10:00:00.000+0100"),
    ("201901", 1, "D", 2, 5, 900, 0, "2019-01-02T12:00:00.000+0100"),
    ("201901", 1, "D", 43, 57, 7200, 0, "2019-01-02T14:00:00.000+0100"),
    ("201901", 1, "E", 5, 2, 100, 3, "2019-01-03T08:00:00.000+0100"),
    ("201901", 1, "E", 2, 5, 200, 3, "2019-01-03T09:00:00.000+0100"),
    ("201901", 1, "E", 5, 5, 50, 3, "2019-01-03T10:00:00.000+0100"),
    ("201901", 2, "G", 163, 28, 4000, 5, "2019-01-03T11:00:00.000+0100"),
    ("201901", 2, "G", 28, 163, 900, 5, "2019-01-03T13:00:00.000+0100"),
    ("201901", 3, "H", 163, 163, 20, 6, "2019-01-04T06:00:00.000+0100"),
    ("201901", 0, "I", 163, 5, 650, 1, "2019-02-01T00:00:00.000+0100"),
    ("201906", 1, "J", 57, 57, 60, 2, "2019-06-01T10:00:00Z"),
    ("201906", 1, "J", 57, 57, 70, 2, "2019-06-01T11:00:00Z"),
    ("201906", 1, "J", 57, 43, 400, 2, "2019-06-01T15:00:00+02:00"),
    ("201906", 1, "J", 28, 5, 2000, 2, "2019-06-01T23:00:00+0200"),
]


def movements_rows(months=("201901", "201906"), copy_first=True):
    rows = []
    for i, (month, ut, code, o, d, secs, age, text) in enumerate(_TRIPS):
        if month not in months:
            continue
        shown = '{"$date": "%s"}' % text if month == "201901" else text
        rows.append((f"r{i:03d}", i, month, ut, code, o, 1, d, 1, secs, age, shown, "28001"))
    if copy_first:
        rows.append(rows[0])  # an exact copy, as the export sometimes delivers
    return rows


def movements(spark, months=("201901", "201906")):
    return spark.createDataFrame(movements_rows(months), MOVEMENT_SCHEMA)
