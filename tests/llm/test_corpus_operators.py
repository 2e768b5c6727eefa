"""Corpus operators against plain versions, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mediamart.llm import (
    decontamination,
    host_rules,
    main_text,
    mixing,
    quality_cnn,
    repeated_passages,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from tests.llm import brute

DOCS = "doc_id long, text string, source string, shard string, mix_size string, rank int"


def _texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeioklmnst", k=rng.randint(2, 7))) for _ in range(300)]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 160))) for _ in range(25)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    near = prose[0].replace(" ", " x ", 1)
    odd = [None, "", " \n\t ", "one", "two words", "É ß 日本 &", "# " * 40, "again " * 70, "line a\nline a\n\nline b\nline a"]
    return [*prose, prose[3], prose[3], near, f"{prose[4]} {passage}", f"{passage}\n{prose[5]}", *odd, " ".join(prose) * 20]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", "é", None][i % 4], "x", "y", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicate_groups_equal_all_pairs(docs):
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert got == {doc_id: (print_, group) for doc_id, print_, group in brute.groups(rows)}


def test_links_of_crowded_shards_connect_what_is_connected(spark):
    rng = random.Random(1)
    points = {0} | {sum(1 << b for b in rng.sample(range(24), 3)) for _ in range(150)} | {(1 << 64) - 1, 1 << 63}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in points]
    found = simhash.links(spark.createDataFrame(signed, "fingerprint long"), tree_points=8).collect()
    parent = {p: p for p in points}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for row in found:
        a, b = row["a"] % 2**64, row["b"] % 2**64
        parent[root(a)] = root(b)
    for a, b in itertools.combinations(points, 2):
        if (a ^ b).bit_count() <= 2:
            assert root(a) == root(b)


def test_one_document_of_each_group_stays_with_null_and_repeated_ids(spark):
    rows = [(2, "a b c d"), (1, "A b c d"), (None, "a b c d"), (None, "other words entirely here"), (5, "z y x"), (5, "z y x")]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(kept, key=str) == sorted([(1, "A b c d"), (None, "other words entirely here"), (5, "z y x")], key=str)


def test_host_rules_measure_like_the_plain_version(docs):
    got = {r["doc_id"]: tuple(r[c] for c in host_rules.MEASURES) for r in host_rules.judge(docs, "source").collect()}
    assert got == {r["doc_id"]: brute.measures(r["text"]) for r in docs.collect()}


def test_bad_hosts_lose_good_documents_and_small_hosts_get_the_benefit_of_the_doubt(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good, "good.example") for i in range(30)]
    rows += [(100 + i, good if i < 3 else "short", "bad.example") for i in range(30)]
    rows += [(200, "short", "new.example"), (201, good, "new.example"), (300, good, None)]
    verdict = host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), "source")
    kept = {r["doc_id"] for r in verdict.where("kept").collect()}
    assert kept == {*range(30), 201, 300}


def test_repeated_passages_equal_the_plain_version(docs):
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == brute.without_repeats([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_shards_are_gapless_whole_and_grow_only_into_the_new_one(docs):
    got = sharding.shuffle_into_shards(docs, shards=5, bucket_bytes=2000)
    assert got.columns == ["doc_id", "text", "source", "mix_size", "rank", "shard", "grown_shard", "slot"]
    rows = got.collect()
    assert sorted((r["doc_id"], r["text"]) for r in rows if r["text"] is not None) == sorted(
        (r["doc_id"], r["text"]) for r in docs.collect() if r["text"] is not None
    )
    for shard, count in Counter(r["shard"] for r in rows).items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(count))
    assert all(r["grown_shard"] in (r["shard"], 5) for r in rows)
    grown = {r["doc_id"]: r["shard"] for r in sharding.shuffle_into_shards(docs, shards=6).collect()}
    assert grown == {r["doc_id"]: r["grown_shard"] for r in rows}


def test_written_shards_keep_their_order(spark, docs, scratch):
    sharding.write_shards(sharding.shuffle_into_shards(docs, shards=3), os.path.join(scratch, "shards"))
    back = spark.read.parquet(os.path.join(scratch, "shards"))
    assert back.count() == docs.count() and {r[0] for r in back.select("shard").distinct().collect()} == {0, 1, 2}


def test_mix_meets_the_targets(docs):
    rows = mixing.lay_out(docs).collect()
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        assert r["mix_taken"] <= 2 * r["mix_size"]
        sizes[r["source"]] += r["mix_size"]
        taken[r["source"]] += r["mix_taken"]
        largest[r["source"]] = max(largest[r["source"]], r["mix_size"])
    want = brute.targets(sizes)
    assert {r["source"]: r["mix_target"] for r in rows} == pytest.approx(want)
    # Texts are taken whole, so the last one may miss the target by half its length.
    assert all(abs(taken[source] - target) <= largest[source] / 2 + 1 for source, target in want.items())
    mixed = mixing.mixed_documents(docs)
    words = mixed.agg(F.sum(mixing.words_in(F.col("text")))).first()[0]
    assert words == sum(taken.values()) and mixed.columns == [c for c in docs.columns if c != "mix_size"]


def test_schedule_spreads_each_source_evenly(spark):
    targets = spark.createDataFrame([("a", 1, 50.0), ("b", 1, 30.0), (None, 1, 20.0)], "source string, source_size long, target double")
    slots = sorted((r["slot"], r["source"]) for r in mixing.schedule(targets, bits=10).collect())
    assert [slot for slot, _ in slots] == list(range(1024))
    for begin in range(0, 1024, 128):
        part = Counter(source for _, source in slots[begin : begin + 128])
        assert abs(part["a"] - 64) <= 2 and abs(part["b"] - 38.4) <= 2


def test_mixed_documents_follow_the_schedule_in_every_pass(spark):
    rows = [(i, f"{'abc'[i % 3]} {i} " + "w " * (i % 7), "abc"[i % 3]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    laid = mixing.lay_out(docs, bucket_words=3000).collect()
    assert any(None not in r["mix_places"] for r in laid)
    copies = [(place, r["doc_id"]) for r in laid for place in r["mix_places"] if place is not None]
    assert len({place for place, _ in copies}) == len(copies)
    mixed = mixing.mixed_documents(docs, bucket_words=3000).collect()
    assert [r["doc_id"] for r in mixed] == [doc_id for _, doc_id in sorted(copies)]
    targets = {r["source"]: r["mix_target"] for r in laid}
    step = len(mixed) // 8
    for begin in range(0, 8 * step, step):
        words = Counter()
        for r in mixed[begin : begin + step]:
            words[r["source"]] += len(r["text"].split())
        for source, target in targets.items():
            assert words[source] / sum(words.values()) == pytest.approx(target / sum(targets.values()), abs=0.03)


def test_mixed_texts_are_whole(spark):
    rows = [(i, "\n  " * (i % 2) + f"title {i}\n\n" + "two  words\tand\nmore " * (3 * i), "ab"[i // 5]) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        assert {tuple(r) for r in mixing.mixed_documents(docs, seed=seed).collect()} <= set(rows)


def test_changed_numbers_and_names_are_still_found_unless_inconsistent(spark):
    question = "In the morning old Maria bought 12 red apples and gave Maria 5 km of rope for 12 days of hard work."
    changed = question.replace("Maria", "Peter").replace("12", "340").replace("5", "7.5")
    mangled = question.replace("old Maria", "old Peter").replace("12 red", "13 red")
    filler = "nothing of note was ever written on this page by anyone at all. "
    rows = [(1, filler + question), (2, filler + changed + " " + filler), (3, filler + mangled), (4, filler * 9), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, question), (8, None), (7, "too short"), (6, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_questions(docs, items).collect()} == {(1, 9), (2, 9)}
    assert {r["doc_id"] for r in decontamination.without_questions(docs, items).collect()} == {3, 4, 5, 6}


def test_written_numbers_are_numbers(spark):
    question = "A farmer had two goats and bought three more goats. How many goats does the farmer have?"
    texts = [question.replace("two", "nine").replace("three", "12"), question.replace("two", "brown").replace("three", "some")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_questions(docs, spark.createDataFrame([(1, question)], "item_id long, text string"))
    assert [(r["doc_id"], r["found"]) for r in found.collect()] == [(0, 1.0)]


def test_changed_names_are_found_at_sentence_starts_and_in_any_case(spark):
    question = "Alice has 5 apples. Alice buys 3 more. Alice gives 2 to Tom. How many apples does Alice have left?"
    opening = "Alice picked 5 ripe apples near the river. Later she sold 3 baskets of them at the old market in town."
    changed = question.replace("Alice", "Peter")
    rows = [(1, changed), (2, changed.upper()), (3, changed.lower()), (4, changed.replace("Peter", "PETER")), (5, question.lower())]
    rows += [(6, question.replace("Alice", "Peter", 2)), (7, "He has 5 apples. He buys 3 more pears. How many does he have left?")]
    rows += [(8, opening.replace("Alice", "Peter")), (9, "Kim is the president of Kenya now."), (10, "the president of the club")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = [(1, question), (2, opening), (3, "Who is the president of France?")]
    found = decontamination.find_questions(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 1) for i in range(1, 6)} | {(8, 2)}
    assert all(r["found"] == 1 for r in found)


def _best_split(text: str, scores: dict[str, float], byte_score: float) -> int:
    """Tokens of the best split, over all ways to cut the text."""
    best = None
    for cuts in itertools.product((0, 1), repeat=len(text) - 1):
        pieces, piece = [], text[0]
        for cut, letter in zip(cuts, text[1:], strict=True):
            if cut:
                pieces.append(piece)
                piece = ""
            piece += letter
        total = count = 0
        for piece in [*pieces, piece]:
            if piece in scores:
                total, count = total + scores[piece], count + 1
            elif len(piece) == 1:
                total, count = total + len(piece.encode()) * byte_score, count + len(piece.encode())
            else:
                break
        else:
            if best is None or (total, -count) > best:
                best = (total, -count)
    return -best[1]


def test_token_counts_equal_the_best_of_all_splits(spark):
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab", "ba", "bab", "c", "▁c", "abc"]
    scores = {piece: -1.3 - 0.37 * i for i, piece in enumerate(pieces)}
    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abc", repeat=n)] + ["é", "aéb"]
    rows = [(i, w) for i, w in enumerate(words)] + [(-1, None), (-2, " \n"), (-3, "ab ab\tabc")]
    got = dict(token_counts.count_tokens(spark.createDataFrame(rows, "doc_id int, text string"), scores, -9.0).collect())
    want = {i: _best_split("▁" + w, scores, -9.0) for i, w in enumerate(words)}
    assert got == want | {-1: 0, -2: 0, -3: 2 * want[words.index("ab")] + want[words.index("abc")]}


def test_long_texts_and_words_are_counted_in_bounded_memory(monkeypatch):
    scores = {piece: -1.0 - 0.3 * i for i, piece in enumerate(["a", "b", "ab", "ba", "bab", "▁a", "▁b", "▁"])}
    rng = random.Random(4)
    words = ["".join(rng.choices("abc", k=rng.choice((3, 9, 400)))).encode() for _ in range(600)]
    text = b" \n".join(words)
    want = token_counts.WordTrie(scores, 3, -9.0).count(text)
    for name, value in {"MAX_NODES": 5_000, "PART_BYTES": 1_000, "LONG_WORD": 50}.items():
        monkeypatch.setattr(token_counts, name, value)
        trie = token_counts.WordTrie(scores, 3, -9.0)
        assert trie.count(text) == want
    assert len(trie.best) <= 5_000 + 1_000 + 400


def test_clashing_columns_and_text_ids(spark):
    rows = [("b", "one two " * 12, "x", "y", "z"), ("a", "one two " * 12, "x", "y", "z"), (None, "three " * 3, "x", "y", "z")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, score string, n_tokens string, _text_key string")
    counted = token_counts.count_tokens(docs, {"▁one": -1.0, "▁two": -1.0}, -9.0)
    assert sorted(counted.columns) == sorted(c for c in docs.columns if c != "text")
    assert {r["doc_id"]: r["n_tokens"] for r in counted.collect()}["a"] == 24
    labels = spark.createDataFrame([("a", 1, 0), ("b", 0, 1)], "doc_id string, quality int, toxic int")
    scored = quality_cnn.score_quality(docs, quality_cnn.fit_quality(docs, labels))
    assert dict(scored.dtypes)["score"] == "double" and len(set(scored.columns)) == len(scored.columns)
    assert sorted(map(tuple, simhash.one_per_group(docs).collect()), key=str) == sorted(rows[1:], key=str)
    left = {r["doc_id"]: r["n_removed"] for r in repeated_passages.remove_repeats(docs).collect()}
    plain = brute.without_repeats([({"a": 1, "b": 2}.get(doc_id, 3), text) for doc_id, text, *_ in rows])
    assert left == {"a": plain[1][1], "b": plain[2][1], None: plain[3][1]}


def test_classifiers_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    for query, label, least in ((quality_cnn.document_quality, "quality", 0.9), (toxicity.document_toxicity, "toxic", 0.9)):
        rows = query(spark, root).where("held_out").collect()
        right = [r["predicted"] == labels[r["doc_id"]][label] for r in rows if r["doc_id"] in labels]
        assert np.mean(right) >= least


def test_group_names_earn_no_toxicity(spark):
    # Made-up sentences in which one group is named mostly in abusive ones.
    abuse, praise = ["idiot scum", "stupid trash", "pathetic loser"], ["kind people", "good food", "warm welcome"]
    texts = [f"these muslim neighbours are {a} {i}" for i in range(10) for a in abuse]
    texts += [f"these christian neighbours are {p} {i}" for i in range(10) for p in praise]
    labels = [1] * 30 + [0] * 30
    neutral = b"a muslim family opened a bakery"
    plain = toxicity.train([t.encode() for t in texts], labels, 0.5, penalty=0.0).score(neutral)
    fair = toxicity.train([t.encode() for t in texts], labels, 0.5).score(neutral)
    assert fair < plain and toxicity.train([t.encode() for t in texts], labels, 0.5).score(b"you idiot scum") > 0.5


def test_group_names_are_swapped_beside_punctuation():
    words = toxicity.words_of(b'"Women, said the muslims. (women) again')
    assert toxicity.swapped(words, toxicity.IDENTITY_TERMS) == toxicity.words_of(b'"men, said the christians. (men) again')
    assert toxicity.swapped(toxicity.words_of(b"nobody, here ..."), toxicity.IDENTITY_TERMS) is None


def test_main_text_drops_marked_and_shared_lines(spark):
    page = "<html><head><title>t</title></head><body><div>Site name</div><div class='cookie-notice'>We use {0}</div>{1}<p>All rights</p></body></html>"
    article = "<article class='has-sidebar'><h1>Title &amp;  {0}</h1><p>Body <b>te</b>xt<p>More<br>lines<aside>Ad</aside><section class='comments'>Nice</section></article>"
    rows = [(i, f"http://h.example/news/{i}?q=1", page.format(i, f"<p>Own  text {i}</p><p>Second {i}</p>")) for i in range(3)]
    rows += [(10, "http://h.example/a/1", page.format(7, article.format(1))), (11, "http://h.example/a/2", page.format(8, article.format(2)))]
    rows += [(20, None, "<p>no url</p><script>var a='<p>';</script>"), (21, "http://h.example/x", None), (22, "bad url", ""), (23, "u", "<p class=\"x>broken")]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {k: got[k] for k in (0, 1, 2)} == {i: f"Own text {i} Second {i}" for i in range(3)}
    assert got[10] == "Title & 1 Body text More lines" and got[11] == "Title & 2 Body text More lines"
    assert got[20] == "no url" and got[21] == "" and got[22] == ""


def test_every_page_is_compared_with_the_nearest_that_differs(spark):
    page = "<body><div>Site name</div>{0}<div>All rights</div></body>"
    story = "<h2>Headline {0}</h2><article><p>Quoted by all<p>Story {0}</article>"
    rows = [(i, f"http://h.example/news/{i}", page.format(story.format(i))) for i in range(3)]
    rows += [(i, f"http://h.example/old/{i}", page.format("<p>Crawled often")) for i in range(3, 7)]
    rows += [(7, "http://h.example/old/7", page.format("<p>Crawled once")), (8, "http://h.example/alone/8", page.format("<p>Alone"))]
    rows += [(9, "http://other.example/9", page.format(story.format(9)))]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = {i: f"Headline {i} Quoted by all Story {i}" for i in range(3)} | dict.fromkeys(range(3, 7), "Crawled often")
    assert got == expected | {7: "Crawled once", 8: "Alone", 9: "Quoted by all Story 9"}


def test_broken_pages_take_time_in_proportion_to_their_length():
    # Made-up pages of about a megabyte each, broken in ways that invite searching to the end again and again.
    broken = {
        "<a href='x' ": 80_000, '<a title="': 100_000, "<![CDATA[ <b>": 80_000, "<div>": 200_000, "<div><p>x</b></i></section>": 40_000,
        "<script": 140_000, "<a '\"": 200_001, "</p ": 250_000, "<!-": 300_000,
    }
    begin = time.process_time()
    for part, times in broken.items():
        main_text.lines_of(part * times)
    main_text.shared_lines([1] * 250_000, [1] * 240_000)
    assert time.process_time() - begin < 1.5 * (len(broken) + 1)


def test_what_never_ends_is_text_or_a_comment():
    pages = {
        "<p>a < b <c": "a < b <c", "<p class=\"x>one<p>two": "one two", "<p>a<!-- b <p>c": "a", "a<![CDATA[ x <b>y]]>z": "az",
        "a<![CDATA[ x <b>y": "ay", "<p title='a > b'>c</p>": "c", "<nav>menu</nav><main>own</main>": "menu own",
    }
    assert {page: " ".join(line for line, _ in main_text.lines_of(page)) for page in pages} == pages


def test_pages_are_compared_across_the_tasks_that_sort_them(spark):
    rows = [(i, f"http://h.example/{i // 30}/{i:03}", f"<p>Menu {i // 2}<p>Own {i}<p>Foot {(i + 1) // 2}") for i in range(90)]
    pages = spark.createDataFrame([*rows, rows[40]], "page_id long, url string, html string")
    paired = {(i, j) for i in range(90) for j in (i - 1, i + 1) if i // 30 == j // 30 and 0 <= j < 90}
    expected = {
        i: " ".join(line for line in html.split("<p>") if not any((i, j) in paired and line in rows[j][2].split("<p>") for j in (i - 1, i + 1)))
        for i, _, html in rows
    }
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    try:
        for value in ("false", "true"):
            spark.conf.set(coalesce, value)
            got = [(r["page_id"], r["text"]) for r in main_text.extract_main_text(pages).collect()]
            assert len(got) == 91 and dict(got) == {i: text.strip() for i, text in expected.items()}
    finally:
        spark.conf.unset(coalesce)


def test_longest_common_subsequence_equals_the_table():
    rng = random.Random(2)
    for _ in range(200):
        a, b = (rng.choices(range(4), k=rng.randint(0, 9)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1][j + 1] = table[i][j] + 1 if a[i] == b[j] else max(table[i][j + 1], table[i + 1][j])
        found = main_text.shared_lines(a, b)
        rest = iter(b)
        assert len(found) == table[-1][-1] and found == sorted(set(found)) and all(a[i] in rest for i in found)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        simhash.near_duplicates(docs),
        simhash.one_per_group(docs),
        quality_cnn.score_quality(docs, quality_cnn.fit_quality(docs, labels)),
        host_rules.judge(docs, "source"),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
        decontamination.find_questions(docs, items),
        decontamination.without_questions(docs, items),
        main_text.extract_main_text(pages),
        token_counts.count_tokens(docs, {"a": -1.0}, -9.0),
        repeated_passages.remove_repeats(docs),
        sharding.shuffle_into_shards(docs),
        mixing.lay_out(docs),
        mixing.mixed_documents(docs),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_pipeline_over_odd_rows(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    result = corpus_pipeline.run(spark, root)
    assert result.count() > 0 and {"doc_id", "text", "shard", "slot"} <= set(result.columns)
