"""Each operator against a plain computation of the same result on small rows."""

import hashlib
import itertools
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import (decontamination, exact_dedup, golomb, hidden_markov, near_dedup, packing,
                         quality, substring_dedup, suffix_dedup, token_counts, url_filter)


def plain(texts):
    return [(r.doc_id, r.text or "") for r in texts.collect() if r.doc_id is not None]


@pytest.mark.parametrize("window", [20, 40])
def test_repeated_word_windows(texts, none, window):
    seen, expected = set(), {}
    for doc_id, text in plain(texts):
        words = text.encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone[i:i + window] = [True] * window
            seen.add(key)
        expected[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    found = substring_dedup.remove_repeats(texts, window, bucket_bytes=4000).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found if r.doc_id} == expected
    assert [r.kept_text for r in found if r.doc_id is None] == [""]
    assert substring_dedup.remove_repeats(none).count() == 0


def test_repeated_byte_strings(texts, none):
    rows = [(r.doc_id, (r.text or "").encode()) for r in texts.collect()]
    counts = Counter(b[i:i + 200] for _, b in rows for i in range(len(b) - 199))
    expected = []
    for doc_id, data in rows:
        gone = bytearray(len(data))
        for i in range(len(data) - 199):
            if counts[data[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        expected.append((doc_id or 0, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                         bytes(b for b, g in zip(data, gone) if not g)))
    found = suffix_dedup.remove_repeats(texts, bucket_bytes=4000).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_golomb_round_trip():
    for values in ([], [0], [5, 6, 7], [0, 2**43], list(range(0, 10**6, 997))):
        assert golomb.decode(golomb.encode(np.array(values, np.uint64))).tolist() == values


@pytest.mark.parametrize("bits", [44, 2])  # two bits make every text a suspect
def test_exact_copies(texts, none, bits):
    groups = defaultdict(list)
    for r in texts.collect():
        key = re.sub("[ \t-\r]", "", r.text or "")
        groups[key].append((-len(r.text or ""), r.doc_id if r.doc_id is not None else math.inf))
    expected = {(doc, min(own)[1], len(own), hashlib.sha256(key.encode()).hexdigest())
                for key, own in groups.items() for _, doc in own if doc != math.inf}
    found = exact_dedup.duplicates(texts, bits, bucket_bytes=4000).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found if r.doc_id} == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    assert exact_dedup.duplicates(none).count() == 0


def test_rows_loaded_twice_leave_one(spark, texts):
    import corpus_pipeline

    docs = texts.where("doc_id in (1, 6)")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_copies(spark, docs.union(docs), "").collect()) == [1, 6]


def test_near_copies(texts, none):
    sets = {}
    for doc_id, text in plain(texts):
        words = re.sub("[A-Z]+", lambda m: m[0].lower(), text).encode().split()
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = near_dedup.near_duplicates(texts).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id} == \
        {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_dedup.near_duplicates(none).count() == 0


def test_near_copies_in_several_blocks(spark, monkeypatch):
    """A chain in which only neighbours are similar enough, dealt over blocks of a few."""
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 4)
    docs = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i * 8, i * 8 + 100))) for i in range(20)],
                                 "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {0}


def test_a_large_group_moves_few_texts(spark, monkeypatch):
    """600 edited copies of one text, most pairs of which are just below the limit, over many
    cells, blocks and tasks: the group is whole, and each text moves a few times only."""
    monkeypatch.setattr(near_dedup, "CELL_NODES", 100)
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 100)
    monkeypatch.setattr(near_dedup, "TASK_SHINGLES", 20_000)
    moved, links_within = [], near_dedup.links_within
    monkeypatch.setattr(near_dedup, "links_within", lambda text, cells, *rest: moved.append(cells.count()) or links_within(text, cells, *rest))
    random, base = np.random.default_rng(1), [f"w{i}" for i in range(400)]
    rows = []
    for i in range(600):
        words = list(base)
        for at in random.integers(0, 400, 5):
            words[at] = f"new{i}"
        rows.append((i, " ".join(words)))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 600 and {r.component_id for r in found} == {0}
    assert sum(moved) < 5 * 600, moved


def test_benchmark_items_are_found(spark, texts, none):
    item = " ".join(f"qé{i}" for i in range(30))
    edited = item.replace("qé29", "other")
    docs = texts.select("doc_id", "text").union(spark.createDataFrame(
        [(50, f"before it {item.upper()} after"), (51, f"so {edited} on"), (52, item[:50])], "doc_id long, text string"))
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (None, "")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contaminated(docs, items).collect()}
    assert set(found) == {50, 51} and found[50].start_word == 2 and found[50].similarity == 1
    assert decontamination.contaminated(none, items).count() == 0
    assert decontamination.contaminated(docs, items.where("false")).count() == 0


def test_texts_shorter_than_a_benchmark_item(spark):
    """Such a text is compared as a whole: 21 of an item's 26 shingles are enough, 20 are not."""
    words = [f"w{i}" for i in range(30)]
    docs = spark.createDataFrame([(n, " ".join(words[:n])) for n in (3, 24, 25, 29)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = decontamination.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.similarity, r.start_word, r.n_words) for r in found) == [(25, 21 / 26, 0, 25), (29, 25 / 26, 0, 29)]


def test_index_lists_every_fingerprint_in_reach():
    """Whatever bits differ, up to the radius, one block has a key in common."""
    assert decontamination.RADIUS >= 24  # at a similarity of 0.8, 3 in a million windows lie further away
    random = np.random.default_rng(3)
    mark = int(random.integers(-2**63, 2**63 - 1))
    listed = set(decontamination.nearby_keys(mark).tolist())
    for _ in range(200):
        other = mark
        for bit in random.choice(64, decontamination.RADIUS, replace=False).tolist():
            other ^= 1 << bit
        own = {i << 13 | other >> at & (1 << size) - 1 for i, (at, size) in enumerate(decontamination.BLOCKS)}
        assert own & listed


def test_scores_are_probabilities(texts, none):
    training = F.col("doc_id") != 4
    rows = {r.doc_id: r for r in hidden_markov.score(texts, training, rounds=2).collect()}
    counts = Counter(w for i, t in plain(texts) if i != 4 for w in [*t.lower().encode().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    words = [*dict(plain(texts))[4].lower().encode().split(), None]
    assert rows[4].n_tokens == len(words) and rows[4].train_tokens == total and not rows[4].trained
    assert rows[4].n_known == sum(counts[w] > 0 for w in words)
    assert rows[4].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
    assert all(r.score < 0 for r in rows.values())
    assert hidden_markov.score(none, training).count() == 0


def small_model(states, kinds):
    random = np.random.default_rng(4)
    first, move, emit = random.random(states), random.random((states, states)), random.random((states, kinds))
    return first / first.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True)


def test_training_counts_against_all_state_paths():
    first, move, emit = model = small_model(3, 5)
    text, total, firsts, moves, emits = [4, 0, 2, 2], 0, np.zeros(3), np.zeros((3, 3)), np.zeros((3, 5))
    for path in itertools.product(range(3), repeat=len(text)):
        p = first[path[0]] * math.prod(emit[s, w] for s, w in zip(path, text)) * math.prod(move[a, b] for a, b in zip(path, path[1:]))
        total += p
        firsts[path[0]] += p
        for a, b in zip(path, path[1:]):
            moves[a, b] += p
        for s, w in zip(path, text):
            emits[s, w] += p
    found = hidden_markov.expected_counts(np.array(text), np.array([4]), model)
    assert all(np.allclose(f, e / total) for f, e in zip(found, (firsts, moves, emits)))
    assert hidden_markov.log_likelihoods(np.array([1, *text]), np.array([1, 4]), model)[1] == pytest.approx(math.log(total))


def test_long_texts_are_learned_as_a_whole():
    """Texts of up to several pieces, against the recursions taken word by word."""
    first, move, emit = model = small_model(4, 9)
    lengths = np.array([1, 63, 64, 65, 128, 700, 2])
    symbols = np.random.default_rng(6).integers(0, 9, lengths.sum())
    firsts, moves, emits, logs = np.zeros(4), np.zeros((4, 4)), np.zeros((4, 9)), []
    for text in np.split(symbols, np.cumsum(lengths)[:-1]):
        alphas, scales = [], []
        for word in text:
            alpha = (alphas[-1] @ move if alphas else first) * emit[:, word]
            scales.append(alpha.sum())
            alphas.append(alpha / scales[-1])
        beta = np.ones(4)
        for t in range(len(text) - 1, -1, -1):
            emits[:, text[t]] += alphas[t] * beta
            if t:
                ahead = emit[:, text[t]] * beta / scales[t]
                moves += move * np.outer(alphas[t - 1], ahead)
                beta = move @ ahead
        firsts += alphas[0] * beta
        logs.append(np.log(scales).sum())
    found = hidden_markov.expected_counts(symbols, lengths, model)
    assert all(np.allclose(f, e) for f, e in zip(found, (firsts, moves, emits)))
    assert np.allclose(hidden_markov.log_likelihoods(symbols, lengths, model), logs)


def test_ids_of_texts_with_any_white_space():
    from tokenizers import Tokenizer

    from bizlens.llm.tokens import Encoder, tokenizer_path

    tokenizer = Tokenizer.from_file(f"{tokenizer_path()}.json")
    random, parts = np.random.default_rng(8), ["word", "a", "'s", "12", "é", "!", " ", " ", " ", "\n", "\t", "\xa0", "\u3000", "\x1c", "\x85"]
    texts = ["word \xa0 \xa0 next"] + ["".join(random.choice(parts, int(random.integers(0, 14)))) for _ in range(4000)]
    code = Encoder(tokenizer_path())
    found = [np.frombuffer(ids, code.dtype).tolist() for ids in code.encode(texts)]
    wrong = [t for t, ids in zip(texts, found) if ids != tokenizer.encode(t, add_special_tokens=False).ids]
    assert wrong == []


def test_packing_restores_every_text(texts, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, place = defaultdict(list), []
    for r in packing.pack(texts, length=64).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        place += range(r.sequence_id * 64 + r.offset, r.sequence_id * 64 + r.offset + r.length)
    assert sorted(place) == list(range(len(place)))
    for r in texts.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert [i for _, part in sorted(pieces[r.doc_id]) for i in part] == ids
    assert packing.pack(none).count() == 0


def test_quality_of_held_out_texts(spark, texts, none):
    good = [(i, f"Plain words number {i} in a row, and then some more of them.", 1) for i in range(60)]
    bad = [(i + 100, f"BUY!! {i} NOW!! ### CLICK!! HERE!! $$$", 0) for i in range(60)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit(docs.drop("quality"), docs.select("doc_id", "quality").where("doc_id % 3 > 0"))
    scores = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in good + bad)
    assert all(0 <= r.score <= 1 for r in quality.score(texts, model).collect())
    assert quality.score(none, quality.fit(none, docs.select("doc_id", "quality"))).count() == 0


def test_token_counts_across_blocks(spark, scratch_dir):
    np.array([5, 5, 1, 1, 7, 7, 7, 7, 7, 1, 9, 9], "<u2").tofile(f"{scratch_dir}/a.bin")
    open(f"{scratch_dir}/empty.bin", "w").close()
    found = token_counts.document_tokens(token_counts.token_files(spark, scratch_dir), end_id=1, block_bytes=4)
    assert sorted((r.place, r.n_tokens, r.ended) for r in found.collect()) == \
        [(0, 2, True), (1, 0, True), (2, 5, True), (3, 2, False)]


def test_dated_lists(spark):
    pages = spark.createDataFrame([(1, "http://a.bad.org/x", 3), (2, "http://a.bad.org/x", 5), (3, "http://bad.org:80", 9),
                                   (4, "no host", 3), (5, None, 3), (6, "http://A.BAD.org", None), (7, "http://notbad.org", 3)],
                                  "page_id int, url string, fetched_at int")
    entries = spark.createDataFrame([("bad.org", 3, True), ("BAD.org", 5, False), ("bad.org", 8, True), (None, 1, True)],
                                    "host string, changed_at int, listed boolean")
    found = url_filter.listed_captures(pages, entries).collect()
    assert {r.page_id for r in found if r.blocked} == {1, 3} and len(found) == 7
    assert url_filter.listed_captures(pages.where("false"), entries).count() == 0
    assert not any(r.blocked for r in url_filter.listed_captures(pages, entries.where("false")).collect())


def test_dated_lists_against_a_replay_of_the_log(spark):
    """Random captures, some twice and one host often, with columns named like the operator's own."""
    random, names = np.random.default_rng(9), ["a.b.c", "b.c", "x.b.c", "c", "d.e", "z.d.e"]
    pages = [(i % 190, f"https://{names[0] if i % 3 else random.choice(names)}/p", int(random.integers(0, 40)), "clash", 1) for i in range(200)]
    log = [(str(random.choice(names)), int(random.integers(0, 40)), bool(random.integers(0, 2)), "clash") for _ in range(60)]
    expected = []
    for page, url, time, *_ in pages:
        host, active = url[8:-2], {}
        for name, at, listed, _ in sorted(log, key=lambda e: (e[1], e[2])):  # on one day, adding comes last
            if at <= time:
                active[name] = at if listed and not (active.get(name, -1) == at) else active.get(name) if listed else None
        parents = [host[i:] for i in range(len(host)) if i == 0 or host[i - 1] == "."]
        hit = next((p for p in parents if ("." in p or p == host) and active.get(p) is not None), None)
        expected.append((page, time, hit is not None, hit or "", active[hit] if hit else -1))
    found = url_filter.listed_captures(
        spark.createDataFrame(pages, "page_id int, url string, fetched_at int, host string, until int"),
        spark.createDataFrame(log, "host string, changed_at int, listed boolean, since string")).collect()
    assert sorted((r.page_id, r.fetched_at, r.blocked, r.listed_host or "", -1 if r.listed_since is None else r.listed_since)
                  for r in found) == sorted(expected)
