"""The strict instant parser agrees with a plain-Python reading of the same rule on generated texts."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from dockwise.functions.times import time_text, unplug_instant, written_date, written_hour

RULE = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})$")


def py_instant(text):
    """UTC wall clock of a qualifying time text, else None."""
    m = RULE.match(text)
    if not m:
        return None
    try:
        wall = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = m.group(2)
    if frac:
        wall = wall.replace(microsecond=int(frac[1:].ljust(6, "0")))
    off = m.group(3)
    if off == "Z":
        minutes = 0
    else:
        digits = off[1:].replace(":", "")
        hh, mm = int(digits[:2]), int(digits[2:])
        if hh > 18 or mm > 59 or (hh == 18 and mm > 0):
            return None
        minutes = (hh * 60 + mm) * (1 if off[0] == "+" else -1)
    return wall - dt.timedelta(minutes=minutes)


def _texts(n=400, seed=11):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        y, mo, d = rnd.choice([2018, 2019, 2020]), rnd.randint(1, 13), rnd.randint(1, 32)
        h, mi, s = rnd.randint(0, 24), rnd.randint(0, 60), rnd.randint(0, 60)
        base = f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}"
        frac = rnd.choice(["", ".1", ".123", ".000001", ".1234567"])
        off = rnd.choice(["Z", "+01:00", "+0200", "-03:30", "-0000", "", "+1", " +01:00", "+14:00"])
        text = base + frac + off
        if rnd.random() < 0.1:
            text = text.replace("T", " ")
        out.append(text)
    return out


def test_parser_matches_plain_python(spark):
    texts = _texts()
    rows = [(t,) for t in texts] + [('{"$date": "%s"}' % t,) for t in texts[:100]]
    df = spark.createDataFrame(rows, "unplug_hourTime string").select(
        "unplug_hourTime", time_text("unplug_hourTime").alias("txt"),
        F.convert_timezone(None, F.lit("UTC"), unplug_instant("unplug_hourTime").cast("timestamp_ntz")).alias("utc"),
        written_date(time_text("unplug_hourTime")).alias("day"), written_hour(time_text("unplug_hourTime")).alias("hour"))
    checked = 0
    for r in df.collect():
        text = r.txt
        assert r.day == text[:10] and r.hour == text[11:19]
        assert r.utc == py_instant(text), text
        checked += r.utc is not None
    assert checked > 50  # a fair share of the generated texts qualify
