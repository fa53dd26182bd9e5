import pytest

from rdfloom.functions.jsonframe import split_objects
from rdfloom.sources.json_file import file_objects, sliced_objects

# Made-up objects: braces, quotes and backslashes inside strings, deep and empty ones, other scripts.
TEXT = '''{"a": "}{", "b": {"c": [1, {"d": "\\\\"}]}} {"e":"\\"}"}{}
[ {"é{": "ü}"} , {"f":
 12.50}]  [] [{"g": "\\\\\\"[,]"}]
{"h": {"i": {"j": {}}}}'''


# Made-up broken files, each wrong in its own way.
BROKEN = ['{"a": 1', '{"a": {}', '{"a": 1}}', '{"a": 1} x', '[{"a": 1} {"b": 2}]', '[{"a": 1},]', '[1]', '{"a": "}', '{a: 1}',
          '[{"a": 1}', '{"a": 1}]', '"{}"', '{"a": {} {"b": 1}', b'{"a": "\xff"}', '{"a": "' + "x}" * 500 + '"}']


def sliced(spark, files):
    """Rows as the reader gives them; each file is ``(name, text, places of the rows that begin a slice)``."""
    rows = []
    for name, text, begins in files:
        data = text if isinstance(text, bytes) else text.encode()
        values = data.split(b"}")
        now = 0
        for i, value in enumerate(values[:-1] if data.endswith(b"}") else values):
            now = i if i in begins else now
            rows.append((name, now, len(data), bytearray(value)))
    return spark.createDataFrame(rows, "file string, slice long, file_size long, value binary").coalesce(1)


def test_objects_do_not_depend_on_the_slices(spark):
    files = []
    for end in ("", "\n"):
        n = TEXT.count("}") + 1
        cuts = [{i} for i in range(n)] + [{i, i + 1} for i in range(n)] + [set(range(0, n, step)) for step in (1, 2, 3)]
        files += [(f"{len(end)}-{i}", TEXT + end, cut) for i, cut in enumerate(cuts)]
    found = {}
    for r in sliced_objects(sliced(spark, files), 1000).orderBy("start").collect():
        assert r.error is None
        assert TEXT.encode()[r.start:].startswith(r.document.encode())
        found.setdefault(r.file, []).append(r.document)
    assert len(found) == len(files)
    assert all(documents == split_objects(TEXT)[1] for documents in found.values())


def test_every_broken_file_is_found(spark):
    files = [(f"{i}-{len(cut)}", text, cut) for i, text in enumerate(BROKEN) for cut in ({0}, {0, 1}, set(range(600)))]
    found = sliced_objects(sliced(spark, files), 1000)
    assert {r.file for r in found.where("error is not null").collect()} == {name for name, _, _ in files}


def test_reading_files(spark, tmp_path):
    text = "\n".join(f'{{"n": {i}, "text": "{"}" * (i % 50)}"}}' for i in range(1000))
    for name in "ab":
        (tmp_path / name).write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        found = file_objects(spark, str(tmp_path)).orderBy("file", "start").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.document for r in found] == text.split("\n") * 2
    assert [r.start for r in found[:2]] == [0, 21]
    (tmp_path / "b").write_text(text + "}")
    with pytest.raises(ValueError, match="b holds text"):
        file_objects(spark, str(tmp_path))
    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "empty").write_text(" \n")
    assert file_objects(spark, str(tmp_path / "c")).count() == 0
