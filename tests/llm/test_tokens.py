from __future__ import annotations

import os
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rendertrack.llm import elias_fano, packing, token_files
from rendertrack.llm.tokenizing import TextEncoder, default_tokenizer_path
from tests.llm.conftest import ODD


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 5000), max_size=700), st.integers(0, 10**6))
def test_coded_values_read_back_one_by_one_and_together(steps, more):
    values = np.cumsum(steps, dtype=np.int64)
    universe = int(values[-1] if len(values) else 0) + more
    coded = elias_fano.Values(elias_fano.encode(values, universe))
    assert coded.all().tolist() == values.tolist()
    assert [coded[i] for i in range(len(coded))] == values.tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.sampled_from("aBcÉß '’.,!?\n\t \u001c1 2|<>é́Σς中\u09dc\u09dd\u09df\u0958\u095fİ"), max_size=40))
def test_remembered_words_give_the_tokenizers_own_ids(name, text):
    tokenizer = encoder(name)
    expected = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer(text), "<u4").tolist() == expected


@pytest.mark.parametrize("letter", "\u09dc\u09dd\u09df\u0958\u0959\u095a\u095b\u095c\u095d\u095e\u095fİ")
def test_letters_that_end_in_a_mark_keep_their_punctuation(letter):
    tokenizer = encoder("word_bpe_49k.json")
    for text in (f"a{letter},", f"{letter}."):
        expected = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer(text), "<u4").tolist() == expected


@cache
def encoder(name):
    return TextEncoder(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)))


def plain_ids(text):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_token_files_hold_all_documents_in_order(spark, odd, tmp_path, monkeypatch):
    token_files.write_token_files(odd, str(tmp_path / "files"))
    rows = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((d for d, _ in ODD), key=lambda d: (d is not None, d))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    found = sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert found == sorted((d or 0, plain_ids(t)) for d, t in ODD)
    segment = spark.read.parquet(str(tmp_path / "files/segments")).first().asDict()
    assert len(token_files.read_document(segment, 0)) > 0


def test_an_empty_corpus_gives_empty_files_and_no_pieces(spark, nothing, tmp_path):
    token_files.write_token_files(nothing, str(tmp_path / "files"))
    assert token_files.read_token_files(spark, str(tmp_path / "files")).count() == 0
    assert packing.pack_documents(nothing).count() == 0


def test_sequences_are_full_and_hold_every_id_once(odd):
    pieces = packing.pack_documents(odd, length=64)
    sequences = packing.sequences(pieces).orderBy("sequence_id").collect()
    lengths = [len(r.ids) // 4 for r in sequences]
    assert [r.sequence_id for r in sequences] == list(range(len(sequences)))
    assert set(lengths[:-1]) == {64} and 0 < lengths[-1] <= 64
    documents = defaultdict(list)
    for r in pieces.orderBy("sequence_id", "offset").collect():
        assert len(r.ids) == 4 * r.length
        documents[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    assert [i for _, ids in documents[5] for i in ids] == plain_ids(ODD[-1][1])
    assert sum(lengths) == sum(len(plain_ids(text)) for _, text in ODD)
