"""The text operators on small odd tables, each against a plain version of the same job.

All texts are made up for the tests.
"""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from geoweave.llm import (
    bytetext,
    decontamination,
    language_id,
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
    quality_rules,
    span_dedup,
    token_files,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string, key string"
WORDS = {"en": "the of and with house river stone window".split(), "es": "el los que con casa río piedra ventana".split()}


def _text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "ing" if lang == "en" else "ado"]) for _ in range(n))


def _rows():
    rng = random.Random(5)
    rows = [(i, _text(rng, lang := "en" if i % 2 else "es", 40 + i), lang, f"s{i % 3}", "clash", "clash") for i in range(60)]
    base = rows[3][1].split()
    rows += [
        (60, rows[3][1], "en", None, None, None),  # a copy
        (61, " ".join([*base[:-1], "changed"]), "en", "s0", None, None),  # a near copy
        (62, None, None, None, None, None),
        (63, "", "en", "s1", None, None),
        (64, " \n\t ", "en", "s1", None, None),
        (65, "Ünïcödé", "es", "s2", None, None),
        (66, _text(rng, "en", 30_000), "en", "s2", None, None),  # a very long text
        (67, "12 34 !!", None, "s2", None, None),
        (68, f"first own line\n{rows[5][1]}\nshort\n{rows[5][1]}", "en", "s0", None, None),
    ]
    return rows


ROWS = _rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows) == len(ROWS)
    return found


def test_lines_stay_only_where_they_come_first(docs, empty):
    found = _by_id(line_dedup.drop_repeated_lines(docs))
    assert found[68].text == "first own line\nshort" and (found[68].n_lines, found[68].n_dropped) == (4, 2)
    assert found[60].text == "" and found[60].n_dropped == 1
    assert found[5].text == ROWS[5][1] and found[62].n_lines == 1
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_rows_of_a_very_common_line_may_part(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PART_ROWS", 3)
    texts = [f"Subscribe to our letter\nthis line is shared by {i // 2}\nonly {i:08}" for i in range(50)]
    shared = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = sorted(line_dedup.drop_repeated_lines(shared).collect())
    assert [found[i].n_dropped for i in range(50)] == [(i > 0) + i % 2 for i in range(50)]
    assert found[0].text == texts[0] and found[7].text == "only 00000007"


def test_lines_with_invalid_bytes_pass_unchanged(spark):
    texts = [b"a line with bad bytes \xff\xfe here\nown one", b"a line with bad bytes \xff\xfe here\nown two \xc3"]  # made up
    rows = spark.createDataFrame([(i, bytearray(t)) for i, t in enumerate(texts)], "doc_id long, text binary")
    kept = line_dedup.drop_repeated_lines(rows.selectExpr("doc_id", "cast(text as string) as text"))
    found = {r.doc_id: bytes(r.data) for r in kept.selectExpr("doc_id", "cast(text as binary) as data").collect()}
    assert found == {0: texts[0], 1: b"own two \xc3"}


def test_repeated_bytes_match_a_plain_scan(docs, empty):
    found, seen = _by_id(span_dedup.remove_repeated_spans(docs)), set()
    for doc_id, text, *_ in ROWS:
        data = (text or "").encode()
        starts = [i for i in range(len(data) - 49) if data[i : i + 50] in seen]
        gone = {k for i in starts for k in range(i, i + 50)}
        seen.update(data[i : i + 50] for i in range(len(data) - 49))
        assert bytes(found[doc_id].kept) == bytes(c for k, c in enumerate(data) if k not in gone)
        assert found[doc_id].n_removed == len(gone)
    assert span_dedup.remove_repeated_spans(empty).count() == 0


def test_near_duplicates_share_a_class(docs, empty):
    found = _by_id(near_duplicates.near_duplicates(docs))
    assert {found[i].class_id for i in (3, 60, 61)} == {3} and found[3].n_links == 2
    assert all(found[i].class_id == i and found[i].n_links == 0 for i in (0, 4, 62, 63, 64, 65, 66))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_many_alternatives_below_one_node_keep_their_links(spark):
    rng = random.Random(1)
    common = _text(rng, "en", 60)
    texts = [f"{common} {_text(rng, 'es', 25)}" for _ in range(40)]  # alike, but not enough
    texts += [t + " end" for t in texts]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(rows).collect()}
    assert all(found[i + 40] == found[i] for i in range(40))


def test_every_link_within_a_large_class_counts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(4)
    common = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(60):  # each differs from the common text in its own way, some from one another too much
        at = rng.randrange(5, 100)
        texts.append(" ".join([*common[:at], *(f"own{i}x{k}" for k in range(rng.randrange(1, 12))), *common[at:]]))
    texts += texts[:5]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    alike = [[len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(rows).collect()}
    assert {r.class_id for r in found.values()} == {0}
    assert [found[i].n_links for i in range(65)] == [sum(row) - 1 for row in alike]
    assert len({sum(row) for row in alike}) > 5


def test_token_files_return_what_was_written(spark, docs, empty, workdir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, path, workdir, length=64)
    found = _by_id(token_files.read_tokens(spark, workdir))
    sums = _by_id(token_files.token_checksums(spark, workdir))
    encoder, start = Tokenizer.from_file(path), 0
    for doc_id, text, *_ in ROWS:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[doc_id].start, found[doc_id].ids) == (start, ids)
        assert sums[doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.encoded_documents(empty, path).count() == 0


def test_benchmark_passages_are_found(spark, docs, empty):
    passage = ROWS[7][1].split()[5:18]
    items = [("long", " ".join(ROWS[7][1].split()[2:20])), ("short", "Ünïcödé"), (None, None), ("none", ""), ("long", " ".join(ROWS[7][1].split()[2:20]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = _by_id(decontamination.benchmark_hits(docs, benchmark))
    assert len(passage) == 13 and found[7].n_hit == 18 and found[7].item_ids == ["long"] and found[7].contaminated
    assert found[65].item_ids == ["short"] and found[62].n_words == 0
    assert sum(r.contaminated for r in found.values()) == 2
    assert decontamination.benchmark_hits(empty, benchmark).count() == 0
    assert not decontamination.benchmark_hits(docs, benchmark.where("false")).where("contaminated").count()


def test_mix_meets_its_targets(spark, empty):
    rows = [(i, f"s{i % 4}" if i % 9 else None, "word " * (20 + i % 30)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mixed_documents(docs).collect()
    total = sum(r.size for r in found)
    targets = {r.target: 0 for r in found}
    for r in found:
        targets[r.target] += r.taken
        assert r.taken <= 3 * r.size and r.target <= 3 * r.source_size + 1e-6
    assert abs(sum({r.source_size: r.target for r in found}.values()) - total) < 1e-3 * total
    assert sorted(found) == sorted(mixing.mixed_documents(docs.repartition(7)).collect())
    assert abs(sum(targets.values()) - total) < 0.02 * total
    assert mixing.mixed_documents(empty).count() == 0


def test_every_source_comes_near_its_target_despite_long_documents(spark):
    rng = random.Random(8)
    sizes = [rng.choice([1, 3, 10, 80, 300, 4000]) for _ in range(900)]
    rows = [(i, f"s{i % 7}", "word " * n, "clash") for i, n in enumerate(sizes)] + [(900, None, None, None), (901, "s0", "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, taken_copies string")
    found = mixing.mixed_documents(docs).collect()
    taken = {}
    for r in found:
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert len(taken) == 8 and all(abs(words - target) <= 3 for (_, target), words in taken.items())
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)


def test_rates_balance_overlapping_constraints(spark):
    rows = [(i, f"s{i % 3}", "en" if i % 5 else "de", 10 + i % 40) for i in range(600)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, lang string, size long")
    total = sum(r[3] for r in rows)
    by_source = spark.createDataFrame([("s0", 0.5 * total), ("s1", 0.3 * total), ("s2", 0.2 * total)], "source string, target double")
    by_lang = spark.createDataFrame([("en", 0.6 * total), ("de", 0.4 * total)], "lang string, target double")
    rates = {(r.source, r.lang): r.rate for r in mixing.balanced_rates(sized, {"source": by_source, "lang": by_lang}).collect()}
    for place, targets in ((1, {"s0": 0.5, "s1": 0.3, "s2": 0.2}), (2, {"en": 0.6, "de": 0.4})):
        for value, share in targets.items():
            assert sum(r[3] * rates[r[1], r[2]] for r in rows if r[place] == value) == pytest.approx(share * total, rel=1e-6)
    # Exponential form: the rates of two sources differ by the same factor in either language.
    assert rates["s0", "en"] / rates["s1", "en"] == pytest.approx(rates["s0", "de"] / rates["s1", "de"])


def test_capped_sources_leave_their_excess_to_others(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 890)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert found == pytest.approx({"a": 30, "b": 300, "c": 670})


def test_quality_rules_learn_symbols(spark, empty):
    rng = random.Random(2)
    rows = [(i, " ".join(w + ("$$$" if i % 4 == 0 else "") for w in _text(rng, "en", 80).split())) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id long, quality int")
    found = quality_rules.judged_documents(docs, labels).where("not base_failed").collect()
    assert len(found) > 300 and all(r.kept == (r.doc_id % 4 != 0) for r in found)
    assert quality_rules.judged_documents(empty, labels).count() == 0
    assert quality_rules.judged_documents(docs, labels.where("false")).where("kept = base_failed").count() == 0


def test_rules_are_searched_in_many_tasks(spark, monkeypatch):
    parts, search = [], quality_rules._best_condition
    monkeypatch.setattr(quality_rules, "_best_condition", lambda bins, *rest: parts.append(bins.rdd.getNumPartitions()) or search(bins, *rest))
    columns = {name: f"double(pmod(xxhash64(id, '{name}'), 1000))" for name in quality_rules.SHARES}
    labelled = spark.range(5000).selectExpr("id as doc_id", "int(id % 4 > 0) as quality", *(f"{sql} as {name}" for name, sql in columns.items()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        quality_rules.learn_rules(labelled)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts and min(parts) > 1


def test_languages_of_held_out_and_mixed_texts(docs, empty):
    model = language_id.learn(docs.where("doc_id < 40 and lang is not null"))
    found = _by_id(language_id.identify(docs, model))
    assert all(found[i].lang_pred == ROWS[i][2] for i in range(40, 60))
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (62, 63, 64, 67))
    mixed = docs.sparkSession.createDataFrame([(1, f"{ROWS[1][1]} {ROWS[2][1]}")], "doc_id long, text string")
    spans = language_id.identify(mixed, model).first().spans
    assert [s.lang for s in spans] == ["en", "es"] and spans[0].n_words == 41
    assert language_id.identified_documents(empty).count() == 0


def test_a_rare_language_is_found_among_a_common_one(spark):
    rng = random.Random(6)
    rare = "talo kivi joki ikkuna ja kanssa vesi puu".split()
    rows = [(i, _text(rng, "en", 1000), "en") for i in range(150)]
    rows += [(i, " ".join(rng.choices(rare, k=30)), "fi") for i in range(150, 160)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(texts.where("doc_id < 155"))
    found = {r.doc_id: r.lang_pred for r in language_id.identify(texts, model).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_toxic_words_are_learned_from_marks(spark, docs, empty):
    rng = random.Random(3)
    rows = [(i, _text(rng, "es", 60) + (" malvadoz" if i % 5 == 0 else "")) for i in range(500)]
    marked = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    classifier = toxicity.learn(marked, labels)
    assert all((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in toxicity.score(marked, classifier).collect())
    assert toxicity.without_toxic(marked, classifier).count() == 400
    assert _by_id(toxicity.scored_documents(docs, labels.where("false")))[62].predicted == 0
    assert toxicity.scored_documents(empty, labels).count() == 0


def test_language_model_beats_word_counts_on_unseen_texts(docs, empty):
    found = _by_id(language_model.scored_documents(docs))
    unseen = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert found[62].n_tokens == 1 and found[66].n_tokens == 30_001
    assert language_model.scored_documents(empty).count() == 0


def _walks(n, first=0):
    """Texts over 2000 words, each of which two others can follow."""
    rng = random.Random(first)
    for i in range(first, first + n):
        word = rng.randrange(2000)
        yield i, " ".join(f"w{(word := (7 * word + rng.randint(1, 2)) % 2000)}" for _ in range(60))


def test_language_model_weighs_words_by_context_as_a_plain_count_does(spark):
    learnt, asked = [*_walks(200)], [*_walks(20, 1000), (2000, "w1 new w8 w57"), (2001, None)]
    model, counts, ngrams = language_model.learn(spark.createDataFrame(learnt, "doc_id long, text string"))
    asked_docs = spark.createDataFrame(asked, "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score(asked_docs, model, counts, ngrams).collect()}
    by_class = {r.doc_id: r for r in language_model.score(asked_docs, model, counts, ngrams.where("false")).collect()}

    def words(text):  # with class and the two words before
        piece = next(bytetext.pieces(pa.array([text])))
        tokens = language_model.tokens(piece)
        classes = language_model._classes(tokens, model.singles)
        row = ["<", "<", *(text or "").split(), ">"]
        return [((row[i], row[i + 1], classes[i]), row[i + 2]) for i in range(len(row) - 2)]

    seen = Counter(pair for _, text in learnt for pair in words(text))
    count, kind = Counter(), {}
    for (context, word), n in seen.items():
        count[word] += n
        kind[word] = context[2]
    frequent = {w for w, n in count.items() if n >= language_model.LEAST_FREQUENT}
    size, distinct, looked_up = Counter(), Counter(kind.values()), Counter()
    for word, n in count.items():
        size[kind[word]] += n
        looked_up[kind[word]] += (n - model.discount) * (word in frequent)
    after = {}
    for (context, word), n in seen.items():
        if word not in frequent:
            after.setdefault(context, {})[word] = n
    for doc_id, text in asked:
        gain = 0.0
        for context, word in words(text):
            if word in frequent or context not in after:
                continue
            c, follows = context[2], after[context]
            plain = (count[word] - model.discount if count[word] else model.discount * distinct[c]) / size[c]
            kept = max(follows.get(word, 0) - 0.7, 0) * (1 - looked_up[c] / size[c])
            gain += math.log10((kept + 0.7 * len(follows) * plain) / sum(follows.values()) / plain)
        assert found[doc_id].score - by_class[doc_id].score == pytest.approx(gain, abs=1e-6)


def test_language_model_weighs_frequent_words_by_context(spark):
    def texts(n, first):  # 200 words of one class, each of which two others can follow
        rng = random.Random(first)
        for i in range(first, first + n):
            word = rng.randrange(200)
            yield i, " ".join(f"{(word := (7 * word + rng.randint(1, 2)) % 200)}ab" for _ in range(100))

    learnt = spark.createDataFrame([*texts(400, 0)], "doc_id long, text string")
    model, counts, ngrams = language_model.learn(learnt)
    unseen = spark.createDataFrame([*texts(20, 1000)], "doc_id long, text string")
    total = sum(r.score for r in language_model.score(unseen, model, counts, ngrams).collect())
    assert total > 2020 * math.log10(1 / 50)  # by counts alone, each word has about one chance in 200

    leaves = np.arange(len(model.forks.first) - 1)
    before = [np.full(len(leaves), 77 + i, np.uint64) for i in range(2)]
    shares = np.exp(language_model._log_leaves(leaves, before, model.forks, model.fork_weights))
    assert len(leaves) > 150 and shares.sum() == pytest.approx(1)


def test_language_model_grows_better_with_more_texts(spark):
    unseen = spark.createDataFrame([*_walks(50, 5000)], "doc_id long, text string")
    totals, sizes = [], []
    for n in (75, 300):
        learnt = language_model.learn(spark.createDataFrame([*_walks(n)], "doc_id long, text string"))
        totals.append(sum(r.score for r in language_model.score(unseen, *learnt).collect()))
        sizes.append(learnt[2].count())
    assert totals[1] > totals[0] + 50 * 60 * 0.2 and sizes[1] > 1.5 * sizes[0]


