"""One large JSON array read by many tasks, against the standard parser."""

from __future__ import annotations

import json
import random

import pytest

from parcelflow.sources.json_arrays import read_json_arrays


def strict(text: str):
    """The objects of a JSON array of objects, or None."""
    try:
        found = json.loads(text, parse_constant=lambda name: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    return found if isinstance(found, list) and all(isinstance(r, dict) for r in found) else None


def made_record(draw: random.Random) -> dict:
    """An invented record with text that looks like structure."""
    text = "".join(draw.choices(['"', "\\", "}", "{", "]", "[", ",", "\n", "é", "😀", "a", " ", "},{"], k=draw.randrange(12)))
    return {"id": draw.randrange(99), text or "k": text, "deep": draw.choice([None, {}, [{"x": [text]}], {"y": {"z": "}"}}, 1.5, ""])}


def test_arrays_equal_the_standard_parser(spark, tmp_path):
    draw = random.Random(5)
    arrays = [[made_record(draw) for _ in range(n)] for n in (0, 1, 2, 60, 300)]
    bodies = [json.dumps(a, indent=indent, ensure_ascii=ascii) for a in arrays for indent in (None, 2) for ascii in (True, False)]
    # Deliberately broken files, and some that look broken but are not.
    bodies += ["", " ", "[", "[]", " [ ] \n", "[{}]", "[{}]}", "[{}] x", "[{}", "[{},{}", "[{}{}]", "[{},,{}]", "[{},]", "[,{}]", "{}", '{"a": [{}]}', "[1, 2]",
               "[{}, 1]", "[[{}]]", "[{}][{}]", "[{'a': 1}]", '[{"a": NaN}]', '[{"a": "}"}]', '[{"a": "]}', '[{"a": "\\"}"}]', "[{}]\n", '[{"a": 1}}]', "}", "[}]", "[{]}", "}{"]
    for n, body in enumerate(bodies):
        (tmp_path / f"{n:03}.json").write_bytes(body.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        elements, files = read_json_arrays(spark, str(tmp_path))
        valid = {int(r.file[-8:-5]): r.valid for r in files.collect()}
        got = {}
        for r in elements.orderBy("file", "position").collect():
            got.setdefault(int(r.file[-8:-5]), []).append(r.record)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for n, body in enumerate(bodies):
        want = strict(body)
        assert bool(valid.get(n)) == (want is not None), body[:80]
        if want is not None:
            assert [json.loads(r) for r in got.get(n, [])] == want


def test_one_file_is_shared_among_tasks(spark, tmp_path):
    (tmp_path / "one.json").write_text(json.dumps([{"order_id": i, "text": "x" * 50} for i in range(2000)]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.option("lineSep", "}").text(str(tmp_path)).rdd.getNumPartitions() > 4
        elements, files = read_json_arrays(spark, str(tmp_path))
        assert elements.count() == 2000 and files.first().valid
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_results_are_stored_once_worked_out(spark, tmp_path):
    """Elements and files are read several times, so neither may go back to the cuts of the texts."""
    (tmp_path / "one.json").write_text('[{"order_id": 1}, {"order_id": null}, {"order_id": 1}, {}]')
    (tmp_path / "cut_off.json").write_text('[{"order_id": 1}, {"order_id": 2')  # deliberately broken
    (tmp_path / "nothing.json").write_text("")
    elements, files = read_json_arrays(spark, str(tmp_path))
    for rows in (elements, files):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" not in plan and "Window" not in plan and "Join" not in plan
    assert {r.file.rsplit("/")[-1]: r.valid for r in files.collect()} == {"one.json": True, "cut_off.json": False}
    one = elements.where("file like '%one.json'").orderBy("position")
    assert [json.loads(r.record) for r in one.collect()] == [{"order_id": 1}, {"order_id": None}, {"order_id": 1}, {}]
