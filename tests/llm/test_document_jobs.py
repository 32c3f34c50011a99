"""The jobs over a folder of tables, whole columns, digests and flags included, against plain
computations. One of the made-up texts is longer than the slices that tasks work on."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from bizlens.llm import decontamination, exact_dedup, hidden_markov, near_dedup, packing, substring_dedup, suffix_dedup


@pytest.fixture(scope="module")
def documents():
    random = np.random.default_rng(11)
    words = [f"t{i}" for i in random.integers(0, 50_000, 60_000)]
    long, passage = " ".join(words), " ".join(words[59_000:59_100])
    assert len(long) > 300_000
    texts = [long, f"before {passage} after", passage, long + " more", None, "", " \t ", "Three Short words", "three short\nwords",
             "a b c d", "A  b c D", 'He said "no" \xa0 \xa0 twice', "ab " * 500, "é" * 400, " ".join(words[:300]),
             " ".join(words[:290] + ["x"] + words[290:300])]
    return dict(enumerate(texts, start=3))


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "clash") for i, t in documents.items()], "doc_id long, text string, bucket string") \
        .write.parquet(f"{path}/documents.parquet")
    return path


def sha(data):
    return hashlib.sha256(data).hexdigest()


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_word_windows(spark, documents, folder):
    seen, expected = set(), []
    for doc_id, text in documents.items():
        words = re.findall(r"[^ \t-\r]+", text or "")
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 19):
            key = tuple(words[i:i + 20])
            if key in seen:
                gone[i:i + 20] = True
            seen.add(key)
        expected.append((doc_id, len(words), int(gone.sum()), sha(" ".join(w for w, g in zip(words, gone) if not g).encode())))
    assert rows(substring_dedup.document_repeats(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_byte_strings(spark, documents, folder):
    data = {i: (t or "").encode() for i, t in documents.items()}
    counts, expected = Counter(hash(b[i:i + 200]) for b in data.values() for i in range(len(b) - 199)), []
    for doc_id, text in data.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if counts[hash(text[i:i + 200])] > 1:
                gone[i:i + 200] = True
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        expected.append((doc_id, len(text), int(gone.sum()), runs, sha(np.frombuffer(text, np.uint8)[~gone].tobytes())))
    assert rows(suffix_dedup.document_repeats(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_equal_texts(spark, documents, folder):
    groups = defaultdict(list)
    for doc_id, text in documents.items():
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    expected = sorted((doc_id, min(group)[1], len(group), doc_id == min(group)[1], sha(key.encode()))
                      for key, group in groups.items() for _, doc_id in group)
    assert rows(exact_dedup.document_copies(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def lowered(text):
    return re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_similar_texts_by_four_words(spark, documents, folder):
    sets = {}
    for doc_id, text in documents.items():
        words = lowered(text)
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    linked = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    first = {i: i for i in sets}
    for _ in sets:
        for a, b in linked:
            first[a] = first[b] = min(first[a], first[b])
    assert rows(near_dedup.document_groups(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == \
        [(i, len(s), first[i], first[i] == i) for i, s in sets.items()]


def test_scores_and_held_out_texts(spark, documents, folder):
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in documents}
    assert len(set(held.values())) == 2
    tokens = {i: [*lowered(t), None] for i, t in documents.items()}
    counts = Counter(w for i, own in tokens.items() if not held[i] for w in own)
    total, kinds = sum(counts.values()), len(counts)
    found = hidden_markov.document_scores(spark, folder).collect()
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in found) == \
        [(i, held[i], len(own), sum(counts[w] > 0 for w in own), total) for i, own in tokens.items()]
    for r in found:
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens[r.doc_id]))
        assert math.isfinite(r.score) and r.score < 0


def test_packed_pieces(spark, documents, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in documents.items()}
    ends, places = Counter(), defaultdict(int)
    found = packing.packed_documents(spark, folder).collect()
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        ends[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
    assert ends == {i: len(own) for i, own in ids.items()}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places[r.sequence_id]
        places[r.sequence_id] += r.length
    assert max(places.values()) <= 2048 and len(places) == math.ceil(sum(map(len, ids.values())) / 2048)


def test_benchmark_items_against_every_window(spark):
    """Items of which more and more words at the end are exchanged, compared at each place. Windows
    below the limit must not be found, and those at or above it must."""
    items = {i: [f"b{i}_{j % 25}" for j in range(n)] for i, n in enumerate((5, 12, 30, 30, 90))}
    docs = {}
    for doc_id in range(120):
        words = list(items[doc_id % 5])
        for at in range(doc_id // 5 % 12):
            words[-1 - at % len(words)] = f"other{at}"
        docs[doc_id] = [f"x{i}" for i in range(doc_id % 7)] + words + ["end"] * (doc_id % 3)

    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    expected = {}
    for doc_id, words in docs.items():
        for item_id, item in items.items():
            own = shingles(item)
            near = [shingles(words[s:s + len(item)]) for s in range(max(1, len(words) - len(item) + 1))]
            best = max((w & own).total() / (w | own).total() for w in near)
            if best >= 0.8:
                expected[doc_id, item_id] = pytest.approx(best)
    found = decontamination.contaminated(
        spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == expected and 30 < len(expected) < 90
