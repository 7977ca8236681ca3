"""Hand-worked grading cases: the four outcomes, empty packages, resubmission and lookups."""

import datetime as dt
import json

import pytest

from tessera.plans import grading

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)


def _case(name, expected, params):
    return {"testName": name, "expectedResult": expected, "params": params}


def _loop(*_):
    while True:
        try:
            while True:
                pass
        except Exception:
            pass


def test_lookups_read_the_stored_results(spark, scratch):
    from .conftest import sf_dir
    stored = grading.run_package_results(spark, sf_dir("sf0.001"), f"{scratch}/pkg")
    some = stored.select("package_id").limit(1).first()[0]
    ids = spark.createDataFrame([(some,), ("never submitted",)], "id STRING")
    looked = {r.package_id: r.result_json for r in grading.lookup_package_results(
        spark.read.parquet(f"{scratch}/pkg/results"), ids).collect()}
    assert looked["never submitted"] == '{"result":[]}'
    assert json.loads(looked[some])["result"] is not None
