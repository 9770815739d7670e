"""Whole corpus tables, also with odd rows, against the plain versions."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
from plain import kept_lines, personal_data, quality_counts, secrets, similar_groups

from loanmart.llm import bpe, queries

digest = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def corpus(spark, request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())


def rows_by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards_are_even_and_whole(spark, corpus):
    folder, texts = corpus
    rows = queries.reshard_documents(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        k: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for k, t in texts.items()}
    assert len(rows) == len(texts)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean, largest = sum(sizes.values()) / queries.SHARDS, max(r.size for r in rows)
    assert all(abs(sizes[k] - mean) <= largest for k in range(queries.SHARDS))


def test_similar_documents(spark, corpus):
    folder, texts = corpus
    assert rows_by_id(queries.similar_documents(spark, folder), "n_shingles", "component_id") == similar_groups(texts, 3, 90)


def test_personal_data(spark, corpus):
    folder, texts = corpus
    found = rows_by_id(queries.personal_data_in_documents(spark, folder), "n_email", "n_ip", "n_card", "n_phone",
                       "base_sha256", "spans")
    for key, text in texts.items():
        spans = personal_data(text)
        counts = Counter(s.split(":")[0] for s in spans)
        assert found.pop(key)[:5] == (*(counts[k] for k in ("email", "ip", "card", "phone")), digest(",".join(spans)))
    assert not found


def test_tokens_equal_those_of_whole_texts(spark, corpus):
    folder, texts = corpus
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)).value
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {k: whole.encode_ordinary(t or "") for k, t in texts.items()}
    assert rows_by_id(queries.tokenized_documents(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == {
        k: (len(x), digest(",".join(map(str, x))), digest(texts[k] or "")) for k, x in ids.items()}


def test_quality_counts(spark, corpus):
    folder, texts = corpus
    found = rows_by_id(queries.document_quality(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", "base_failed", "kept")
    for key, text in texts.items():
        counts = quality_counts(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        *got, kept = found.pop(key)
        assert tuple(got) == (*counts, failed) and not (failed and kept)
    assert not found


def test_lines_kept(spark, corpus):
    folder, texts = corpus
    assert rows_by_id(queries.deduplicated_lines(spark, folder), "n_lines", "n_dropped", "kept_sha256") == {
        k: (n, dropped, digest(text)) for k, (n, dropped, text) in kept_lines(texts).items()}


def test_secrets(spark, corpus):
    folder, texts = corpus
    found = rows_by_id(queries.secrets_in_documents(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    for key, text in texts.items():
        spans = secrets(text)
        counts = Counter(s.split(":")[0] for s in spans)
        *got, more = found.pop(key)
        assert tuple(got) == (counts["assign"], counts["access"], counts["hex"], digest(",".join(spans)))
        assert set(spans) <= set(more.split(",")) | {""}
    assert not found


def test_languages_of_held_out_documents(spark, corpus):
    folder, texts = corpus
    known = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect())
    found = rows_by_id(queries.document_languages(spark, folder), "held_out", "lang_pred", "score")
    assert found.keys() == texts.keys()
    right = [lang == known[k] for k, (held_out, lang, _) in found.items() if held_out and known[k] and lang != "und"]
    assert sum(right) >= 0.95 * len(right)
    assert all(lang == "und" for k, (_, lang, _) in found.items() if not any(c.isalpha() for c in texts[k] or ""))
    assert all(0 <= score <= 1 for _, _, score in found.values())
