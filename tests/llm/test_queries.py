"""The corpus jobs as they are run, against plain versions of them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

import corpus_pipeline
from rendertrack.llm import queries
from tests.llm.conftest import corpus, sentence

WHITE_SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COMMON = sentence(100, 12)  # stands in all benchmark items
ITEMS = [(i, f"{sentence(i, 8)} {COMMON} {sentence(i + 50, 6)}") for i in range(30)] + [(40, "Four short words here"), (41, "")]
LINE = "This notice stands below many of the texts here, word for word."


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: clean ones, copies, junk, passages and shared lines."""
    texts = {i: ". ".join(sentence(200 + i + k, 9).capitalize() for k in range(8)) for i in range(60)}
    texts |= {60 + i: texts[i] for i in range(5)} | {70 + i: f"{texts[10 + i]}\n  {LINE.upper()} \nend {i}" for i in range(7)}
    texts |= {80: f"{texts[20]} {COMMON}", 81: f"{texts[21]} four SHORT words, here. {ITEMS[3][1]}", 82: None, 83: "", 84: "\n\n"}
    texts |= {90 + i: "$$$ <b> BUY now!!! " * 30 for i in range(20)}
    path = tmp_path_factory.mktemp("tables")
    docs = corpus(spark, texts.items()).withColumnRenamed("words", "source").drop("lang")
    docs.selectExpr("*", "cast(length(text) as long) n_chars").write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(ITEMS, "item_id int, text string").write.parquet(str(path / "benchmark.parquet"))
    labels = [(i, int(i < 90)) for i in texts if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(path / "labels.parquet"))
    return str(path), texts


def test_contaminated_documents(spark, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for item_id, text in ITEMS:
        item = words(text)
        for at in range(max(len(item) - 9, 1) if item else 0):
            windows[tuple(item[at : at + 10])].add(str(item_id))
    result = {row.doc_id: tuple(row)[1:] for row in queries.contaminated_documents(spark, folder[0]).collect()}
    for doc_id, text in folder[1].items():
        own, hit, items = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(own) - size + 1):
                if found := windows.get(tuple(own[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= found
        assert result[doc_id] == (len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))


def test_deduplicated_lines(spark, folder):
    key = lambda line: line.strip(WHITE_SPACE).translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in folder[1].items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    shared = {line: max(ids) for line, ids in holders.items() if len(line) >= 40 and len(ids) >= 5}
    assert shared
    result = {row.doc_id: tuple(row)[1:] for row in queries.deduplicated_lines(spark, folder[0]).collect()}
    for doc_id, text in folder[1].items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if shared.get(key(line), doc_id) == doc_id]
        assert result[doc_id] == (len(lines), len(lines) - len(kept), digest("\n".join(kept)))


def test_statistics_of_documents(spark, folder):
    result = {row.doc_id: row for row in queries.documents_by_rules(spark, folder[0]).collect()}
    for doc_id, text in folder[1].items():
        text, row = text or "", result[doc_id]
        words, lines = re.findall(f"[^{WHITE_SPACE}]+", text), [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        times = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + i for at in range(len(words) - 2) for i in range(3) if times[tuple(words[at : at + 3])] > 1}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)


def test_the_pipeline_packs_what_its_stages_keep(spark, folder):
    pieces = corpus_pipeline.run(spark, folder[0]).collect()
    held = defaultdict(list)
    for piece in pieces:
        held[piece.doc_id].append((piece.start, piece.length))
        assert piece.offset + piece.length <= 2048
    for doc_id, parts in held.items():
        parts.sort()
        assert [start for start, _ in parts] == [sum(length for _, length in parts[:i]) for i in range(len(parts))]
    junk, copies = set(range(90, 110)), set(range(60, 65))
    assert set(range(60)) <= set(held)
    assert not set(held) & (junk | copies | {80, 81})
