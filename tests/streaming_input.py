"""Builds streaming test input: a table cut into consecutive Parquet files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def write_chunks(source: str, folder: str, name: str, chunks: int, start: int = 0,
                 stop: int | None = None) -> None:
    """Write chunks ``start..stop`` of ``source`` (cut in file order) as separate
    files under ``folder/<name>.parquet/``, with increasing modification times."""
    table = pq.read_table(source)
    target = f"{folder}/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    size = -(-table.num_rows // chunks)
    for i in range(start, stop if stop is not None else chunks):
        path = f"{target}/part-{i:04d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def write_readings(folder: str, name: str, rows: list[tuple], stamp: int) -> None:
    """Write sensor readings ``(_id, ts, vehicle, type, speed)`` as one file of
    ``folder/sensor_readings.parquet/`` with modification time ``stamp``."""
    import pyarrow as pa

    schema = pa.schema([
        ("_id", pa.string()), ("ts", pa.timestamp("us", tz="UTC")),
        ("meta", pa.struct([("vehicle_id", pa.string()), ("sensor_type", pa.string())])),
        ("speed", pa.float64()), ("fuel_level", pa.float64()), ("engine_temp", pa.float64()),
        ("readings", pa.struct([("voltage", pa.float64())])),
    ])
    records = [{"_id": i, "ts": ts, "meta": {"vehicle_id": v, "sensor_type": t}, "speed": s,
                "fuel_level": None, "engine_temp": None, "readings": None}
               for i, ts, v, t, s in rows]
    target = f"{folder}/sensor_readings.parquet"
    os.makedirs(target, exist_ok=True)
    path = f"{target}/{name}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema=schema), path)
    os.utime(path, (stamp, stamp))
