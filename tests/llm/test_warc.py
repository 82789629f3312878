"""Archives: what is written is read back, files are the same in every run, and damage is found."""

import gzip
import hashlib

import pytest

from hemaflow.llm.warc import read_archive, write_archive


def pages(spark):
    large = "é" * 700
    rows = [(i, f"http://a.example/{i}\n", large + str(i % 3) if i % 2 else "small", "x") for i in range(60)]
    rows += [(60, None, None, "x"), (None, "u", large, "x"), (61, "u", "", "x"), (61, "u", "", "x")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def test_round_trip(spark, tmp_path):
    df = pages(spark)
    manifest = write_archive(df, str(tmp_path / "a"), ids=7, file_bytes=400)
    got = sorted(map(tuple, read_archive(manifest, str(tmp_path / "a")).collect()), key=str)
    rows = [(r.page_id, (r.html or "").encode()) for r in df.collect()]
    expected = []
    for page_id, payload in rows:
        same = [p for p, other in rows if other == payload and p is not None] if len(payload) >= 1000 else []
        kept = max(same) if len(same) > 1 else None
        refers = kept if page_id is not None and kept not in (None, page_id) else None
        kind = "revisit" if refers is not None else "response"
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), kind, refers))
    assert got == sorted(expected, key=str)

    again = write_archive(df.repartition(5), str(tmp_path / "b"), ids=7, file_bytes=400)
    files = [{r.final.rpartition("/")[2]: open(r.final, "rb").read() for r in m.collect()} for m in (manifest, again)]
    assert files[0] == files[1] and len(files[0]) > 9
    assert not list(tmp_path.glob("*/*.tmp"))


def test_damage_and_empty_tables(spark, tmp_path):
    manifest = write_archive(pages(spark).where("page_id = 4"), str(tmp_path / "c"))
    name = manifest.first().final
    data = gzip.decompress(open(name, "rb").read()).replace(b"small", b"smell")
    with open(name, "wb") as out:
        out.write(gzip.compress(data))
    with pytest.raises(Exception, match="damaged"):
        read_archive(manifest, str(tmp_path / "c")).collect()
    none = write_archive(pages(spark).limit(0), str(tmp_path / "d"))
    assert read_archive(none, str(tmp_path / "d")).collect() == []
