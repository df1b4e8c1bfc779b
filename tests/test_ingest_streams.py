"""Damaged dumps, and the running term table over many batches."""

from commentlab.plans import ingest


def test_malformed_lines_are_set_aside(spark, scratch):
    # Lines made up for the test; four of the six are malformed.
    lines = [
        '{"id": "a1", "body": "fine", "retrieved_on": 5, "edited": false}', '{"retrieved_on": 6', '{"id": "a2", "score": "n/a"}',
        '{"id": "a3"}', "no object", '{"id": "a4", "gilded": 1.5}',
    ]
    path = f"{scratch}/dump.json"
    with open(path, "w") as file:
        file.write("\n".join(lines))
    found, counts = ingest.stage_damaged_comments(spark, path, f"{scratch}/staged")
    rows = found.collect()
    assert counts == {"comments": 2, "malformed": 4}
    assert {r["id"] for r in rows if r["raw_line"] is None} == {"a1", "a3"}
    assert {r["raw_line"] for r in rows} - {None} == {lines[1], lines[2], lines[4], lines[5]}
    assert all(v is None for r in rows if r["raw_line"] for k, v in r.asDict().items() if k != "raw_line")


def test_every_damaged_line_gives_one_row(spark, scratch):
    # Made-up lines that begin like good ones, or hold more than one object.
    bad = [
        '{"id": "b1"} trailing', '{"id": "b2"}{"id": "b3"}', '[{"id": "b4"}, {"id": "b5"}]', '[{"id": "b6"}]', "", "  ", '{"id": "b7"},{"id": "b8"}',
        '{"id": "b9"}],[{"id": "c1"}', '{"id": "c2"},"line":{"id": "c3"}', '{"id": "c4"}}', '"text"', "null", "7",
    ]
    good = ['{"id": "a1", "body": "}{ ] [", "unknown": [1, {"x": null}]}', ' {"id": "a2"} ', "{}"]
    path = f"{scratch}/dump.json"
    with open(path, "w") as file:
        file.writelines(f"{line}\n" for line in [*bad, *good])
    rows = ingest.stage_damaged_comments(spark, path, f"{scratch}/staged")[0].collect()
    assert sorted(r["raw_line"] for r in rows if r["raw_line"] is not None) == sorted(bad)
    assert [r["id"] for r in rows if r["raw_line"] is None and r["id"]] == ["a1", "a2"] and len(rows) == len(bad) + len(good)
