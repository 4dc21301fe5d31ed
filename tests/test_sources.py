"""Readers: CSV with multi-line text and a fixed schema, and a folder of photo files."""

from __future__ import annotations

import os
import struct
import tempfile

import numpy as np
from pyspark.sql import types as T
from adcast.sources.tables import read_csv


def test_csv_keeps_multiline_text(spark):
    folder = tempfile.mkdtemp(prefix="adcast-csv-")
    with open(os.path.join(folder, "ads.csv"), "w", encoding="utf-8") as f:
        # Made-up rows for the test; the second description spans two lines.
        f.write('item_id,description,price,activation_date\n')
        f.write('a1,"Продам стол",100.5,2017-03-15\n')
        f.write('a2,"Две строки\nвторая, с запятой",,2017-03-16\n')
    schema = T.StructType([T.StructField("item_id", T.StringType()), T.StructField("description", T.StringType()),
                           T.StructField("price", T.DoubleType()), T.StructField("activation_date", T.DateType())])
    rows = {r.item_id: r for r in read_csv(spark, folder, schema).collect()}
    assert rows["a2"].description == "Две строки\nвторая, с запятой"
    assert rows["a2"].price is None and str(rows["a1"].activation_date) == "2017-03-15"


def _bmp(pixels_bgr: np.ndarray) -> bytes:
    h, w, _ = pixels_bgr.shape
    row_len = (w * 3 + 3) // 4 * 4
    body = b"".join(pixels_bgr[y].tobytes().ljust(row_len, b"\0") for y in range(h - 1, -1, -1))
    header = struct.pack("<2sIHHI", b"BM", 54 + len(body), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return header + info + body
