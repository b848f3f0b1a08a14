"""Delimited readers over folders of files that each start with a header."""

from __future__ import annotations

import os

from reviewlens.sources.files import read_delimited
from reviewlens.sources.tables import BUSINESS_SCHEMA

from tests.helpers import rows_of

HEADER = "business_id\tname\taddress\tcity\tstate\tpostal_code\tlatitude\tlongitude\tstars\treview_count\tcategories\n"


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_every_file_header_is_skipped(spark, scratch_dir):
    folder = f"{scratch_dir}/listings"
    # Made-up listings: a quoted id that begins with a digit, NULL markers, a half star.
    _write(folder, "a.tsv", HEADER + 'b1\tBlue Door\tElm St\tTempe\tAZ\t"85281"\t33.0\t-112.0\t5\t3\tRestaurants, Bars\n')
    _write(folder, "b.tsv", HEADER + '"4b"\tCorner Shop\t"Oak St, Unit 4"\tTempe\tAZ\t"85281"\t34.0\t-111.0\t3.5\t2\tNULL\n')
    _write(folder, "c.tsv", HEADER)
    typed = sorted(rows_of(read_delimited(spark, folder, BUSINESS_SCHEMA, sep="\t", null_value="NULL")))
    assert typed == [
        ("4b", "Corner Shop", "Oak St, Unit 4", "Tempe", "AZ", "85281", 34.0, -111.0, 3.5, 2, None),
        ("b1", "Blue Door", "Elm St", "Tempe", "AZ", "85281", 33.0, -112.0, 5.0, 3, "Restaurants, Bars"),
    ]
    untyped = read_delimited(spark, folder, None, sep="\t")
    assert untyped.columns == HEADER.strip().split("\t")
    assert sorted(r["stars"] for r in untyped.collect()) == ["3.5", "5"]
    assert sorted(r["categories"] for r in untyped.collect()) == ["NULL", "Restaurants, Bars"]
