"""The streaming upsert survives a restart: files arriving after a stop are applied once."""

from __future__ import annotations

import os
from datetime import timezone

import golden


def _land(root, names):
    for (path, ts), text in golden.FILES.items():
        if path in names:
            full = os.path.join(root, path)
            os.makedirs(os.path.dirname(full), exist_ok=True)
            with open(full, "w") as f:
                f.write(text.strip() + "\n")
            stamp = ts.replace(tzinfo=timezone.utc).timestamp()
            os.utime(full, (stamp, stamp))


def _write(path, text, age_days=0):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text.strip() + "\n")
    stamp = os.stat(path).st_mtime - age_days * 86400
    os.utime(path, (stamp, stamp))


def test_union_widens_numbers(spark):
    from workhours.operators.reshape import union_relaxed

    frames = [spark.sql("select 1 as a, 1 as b, 1 as c"), spark.sql("select 2L as a, 1.5D as b, 'x' as c")]
    assert dict(union_relaxed(frames).dtypes) == {"a": "bigint", "b": "double", "c": "string"}


def test_union_finds_common_types(spark):
    from workhours.operators.reshape import union_relaxed

    first = "select 1.25BD as a, 1.5BD as b, date'2026-01-05' as c, date'2026-01-05' as d, 7Y as e, 1.0BD as f, null as g"
    second = "select cast(1 as decimal(28,1)) as a, 3000000000L as b, timestamp_ntz'2026-01-05 10:00:00' as c, 'x' as d, 7S as e, 0.5F as f, 2 as g"
    union = union_relaxed([spark.sql(first), spark.sql(second)])
    assert dict(union.dtypes) == {"a": "decimal(29,2)", "b": "decimal(20,1)", "c": "timestamp_ntz", "d": "string", "e": "smallint", "f": "double", "g": "int"}
    assert str(union.first()["a"]) == "1.25" and str(union.first()["c"]) == "2026-01-05 00:00:00"
