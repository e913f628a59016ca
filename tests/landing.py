"""Tiny landing files built by the tests: raw arrival rows with every field the schema has.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from landfall.sources.tables import ARRIVALS

EPOCH = dt.date(1960, 1, 1)


def sas(d: dt.date | None):
    return None if d is None else float((d - EPOCH).days)


def record(cicid, month, port, arrival, departure=None, landing_file="f1", landed=None, **extra):
    row = {f.name: None for f in ARRIVALS.fields}
    row.update(cicid=float(cicid), i94yr=2016.0, i94mon=float(month), i94port=port,
               arrdate=sas(arrival), depdate=sas(departure), i94mode=1.0, i94visa=2.0,
               landing_file=landing_file,
               landed_at=landed or dt.datetime(2016, month, 28, tzinfo=dt.timezone.utc))
    row.update(extra)
    return tuple(row[f.name] for f in ARRIVALS.fields)


def write_landing_file(spark, landing_dir: str, name: str, rows: list[tuple], order: int) -> None:
    """Writes one landing file and stamps its modification time with its landing order."""
    tmp = f"{landing_dir}/_build_{name}"
    spark.createDataFrame(rows, ARRIVALS).coalesce(1).write.parquet(tmp)
    os.makedirs(landing_dir, exist_ok=True)
    target = f"{landing_dir}/{name}.parquet"
    shutil.copy(glob.glob(f"{tmp}/*.parquet")[0], target)
    shutil.rmtree(tmp)
    stamp = 1_500_000_000 + order * 60
    os.utime(target, (stamp, stamp))


def local(path: str) -> str:
    return path.removeprefix("file:")
