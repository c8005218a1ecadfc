"""Parcel ids in exponent form become the digits they stand for; other text stays."""

from parcelspark.functions.text import repair_exponent

IDS = {
    "1.23456789012E12": "1234567890120",
    "1.5E20": "150000000000000000000",
    " 12e3 ": "12000",
    "1.29E1": "12",
    "5E-1": "0",
    "12E3D": "12E3D",
    "12E3F": "12E3F",
    "1E999": "1E999",
    "Property Appraiser": "Property Appraiser",
    "00123": "00123",
    None: None,
}


def test_exponent_ids(spark):
    df = spark.createDataFrame([(k,) for k in IDS], "parcel_id string")
    assert {r[0]: r[1] for r in df.select("parcel_id", repair_exponent("parcel_id")).collect()} == IDS
