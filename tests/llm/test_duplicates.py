import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from shoplens.llm.components import connected_components
from shoplens.llm.exact_dedup import directory, exact_duplicates, keep_first_copies
from shoplens.llm.key_maps import split_by_hash
from shoplens.llm.passages import SuffixAutomaton, _passages, remove_repeated_passages
from shoplens.llm.simhash import keep_one_per_group, near_duplicates

UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def same(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_groups_match_comparing_all_texts(odd_docs, odd_rows, bits):
    ids = defaultdict(list)
    for i, text, _ in odd_rows:
        ids[same(text)].append(i)
    want = Counter()
    for i, text, _ in odd_rows:
        group = ids[same(text)]
        first = min(j for j in group if j is not None)
        want[i, first, len(group), i == first, hashlib.sha256(same(text).encode()).hexdigest()] += 1
    got = exact_duplicates(odd_docs, capacity=5, key_bits=bits).drop("bucket").collect()
    assert Counter(map(tuple, got)) == want


def test_one_row_of_each_text_stays_with_its_columns(odd_docs, odd_rows):
    kept = keep_first_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(same(r.text) for r in kept.collect()) == Counter({same(t) for _, t, _ in odd_rows})


def test_copies_are_found_in_buckets_that_were_split(spark):
    docs = spark.range(600).selectExpr("id as doc_id", "concat('text ', id % 200) as text")
    rows = exact_duplicates(docs, capacity=20).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} == {(i, i % 200, 3) for i in range(600)}
    assert len({r.bucket for r in rows}) >= 10


def test_directory_splits_until_buckets_fit(spark):
    keys = spark.range(2000).selectExpr("xxhash64(id) as key")
    table, depth = directory(keys, 100)
    sizes = keys.selectExpr(f"shiftrightunsigned(key, {64 - depth}) as entry").join(table, "entry")
    sizes = sizes.groupBy("bucket_prefix", "local_depth").count().collect()
    assert sum(r["count"] for r in sizes) == 2000
    assert max(r["count"] for r in sizes) <= 100


def fingerprint(text):
    found = words((text or "").translate(UPPER))
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicate_groups_match_comparing_all_pairs(odd_docs, odd_rows):
    prints = [fingerprint(t) for _, t, _ in odd_rows]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    first = {}
    for g, (i, _, _) in zip(group, odd_rows):
        first[g] = min(j for j in (i, first.get(g)) if j is not None) if i is not None or g in first else None
    want = Counter((i, p, first[g]) for (i, _, _), p, g in zip(odd_rows, prints, group))
    got = near_duplicates(odd_docs).collect()
    assert Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in got) == want
    kept = Counter((r.doc_id, r.text) for r in keep_one_per_group(odd_docs).collect())
    assert kept == Counter((i, text) for g, (i, text, _) in zip(group, odd_rows) if i is None or first[g] == i)


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 6), (1, "a b", 5, 6), (2, "a b", 7, 8)], "doc_id long, text string, _fp int, copy int")
    assert [tuple(r) for r in keep_first_copies(docs).collect()] == [(1, "a b", 5, 6)]
    assert {tuple(r) for r in keep_one_per_group(docs).collect()} == {(1, "a b", 5, 6)}


def test_another_text_under_the_id_of_a_near_copy_stays(spark):
    rows = [(1, "one two three"), (2, "one two three"), (2, "quite another text"), (3, "quite another text")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [rows[0], rows[2]]


@pytest.mark.parametrize("removal", [keep_first_copies, keep_one_per_group])
def test_texts_without_copies_are_not_shuffled(spark, removal):
    docs = spark.range(2000).selectExpr("id as doc_id", "concat('text ', sha2(string(id % 1900), 256)) as text")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the list of copies were large
    try:
        kept = removal(docs)
        plain = kept._jdf.queryExecution().sparkPlan().children().head().toString()
        assert "SortMergeJoin" not in plain and "ShuffledHashJoin" not in plain
        assert sorted(r.doc_id for r in kept.collect()) == list(range(1900))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("listed", [0, 1, 1000])
def test_rows_split_by_hash(spark, listed):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) as h")
    marked, others = split_by_hash(rows, rows.h, rows.where(f"id < {listed}").select("h"))
    ids = [r.id for r in marked.collect()]
    assert set(ids) >= set(range(listed)) and len(ids) <= listed + 600
    assert sorted(ids + [r.id for r in others.collect()]) == list(range(20_000))


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


@pytest.mark.parametrize("crowd", [5000, 3])
def test_repeated_passages_match_comparing_all_windows(odd_docs, odd_rows, crowd):
    first = {}
    for i, text, _ in odd_rows:
        w = words(text)
        for at in range(len(w) - 12 if i is not None else 0):
            key = tuple(w[at : at + 13])
            first[key] = min(i, first.get(key, i))
    want = Counter()
    for i, text, _ in odd_rows:
        w = words(text)
        gone = {
            at + n for at in range(len(w) - 12 if i is not None else 0) if first[tuple(w[at : at + 13])] < i for n in range(13)
        }
        want[i, len(w), len(gone), " ".join(x for n, x in enumerate(w) if n not in gone)] += 1
    assert Counter(map(tuple, remove_repeated_passages(odd_docs, crowd=crowd).collect())) == want


def test_a_common_phrase_is_shared_among_tasks(spark):
    rng = random.Random(5)

    def around():
        return " ".join(str(rng.random()) for _ in range(12))

    rows = [(i, i, f"{around()} as far as we can tell {around()}") for i in range(300)]
    passages = _passages(spark.createDataFrame(rows, "doc_id long, row long, text string"), 13, 6, crowd=20)
    assert all(r["count"] <= 20 for r in passages.groupBy("key").count().collect())


def test_matching_statistics():
    known, text = ["a b a b c".split(), "b b c a".split()], "b a b c a b b c x c a".split()
    automaton = SuffixAutomaton()
    for passage in known:
        automaton.add(passage)
    runs = {tuple(p[i:j]) for p in known for i in range(len(p)) for j in range(i, len(p) + 1)}
    want = [max(n for n in range(end + 1) if tuple(text[end - n : end]) in runs) for end in range(1, len(text) + 1)]
    assert list(automaton.matches(text)) == want


def test_empty_tables(odd_docs):
    none = odd_docs.where("false")
    for operator in (exact_duplicates, near_duplicates, remove_repeated_passages, keep_first_copies, keep_one_per_group):
        assert operator(none).count() == 0
