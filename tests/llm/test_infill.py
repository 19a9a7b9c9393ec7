"""Fill-in-the-middle examples against a plain rewriting of each text, and restored texts."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from volsmith.llm import infill, queries

#: Made-up texts with marks, parts of marks, and characters of one to four bytes.
ODD = ["", "a", "<", "<P", ">", "<P>", "x <S> y", "<M", ">>", "<<S", "Zwei Wörter", "中文 text 🙂 end", "Aa1bB\n\n c", None, "same words here", "same words here"]


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    pre, mid, suf = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(pre), len(mid), f"<S>{suf}<P>{pre}<M>{mid}"
    return doc_id, len(units), "psm", len(pre), len(mid), f"<P>{pre}<S>{suf}<M>{mid}"


def rows() -> list[tuple]:
    pick = random.Random(2)
    texts = ODD + ["".join(pick.choice("aB<PSM> \nñ中🙂") for _ in range(pick.randrange(60))) for _ in range(600)]
    return [*enumerate(texts), (3, "again"), (3, "again"), (None, "no id at all"), (700, "long word " * 9000 + "é" * 9000)]


@pytest.mark.parametrize("sizes", [(1 << 22, 1 << 20, 1 << 12), (40, 7, 4)])
def test_examples_and_restored_texts(spark, monkeypatch, sizes):
    for name, size in zip(("BATCH", "WINDOW", "BLOCK"), sizes, strict=True):
        monkeypatch.setattr(infill, name, size)
    given = [r for r in rows() if sizes[0] > 40 or len(r[1] or "") < 1000]
    docs = spark.createDataFrame([(*r, "x", 5) for r in given], "doc_id long, text string, form string, n int").coalesce(2)
    made = infill.transform(docs)
    assert sorted(map(tuple, made.collect()), key=repr) == sorted((expected(*r) for r in given), key=repr)
    restored = infill.restore(made).select("doc_id", "restored").collect()
    assert sorted(map(tuple, restored), key=repr) == sorted(((i, t or "") for i, t in given), key=repr)


def test_no_documents_make_no_examples(spark):
    made = infill.transform(spark.createDataFrame([], "doc_id int, text string"))
    assert infill.restore(made).collect() == [] and made.schema["doc_id"].dataType.simpleString() == "int"


def test_examples_job(spark, tmp_path):
    docs = [r for r in rows() if r[0] is not None]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: sha256(text.encode()).hexdigest()
    want = [(*(e := expected(i, t))[:5], digest(e[5]), digest(t or "")) for i, t in docs]
    got = queries.infill_examples(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
