"""Near-duplicates, repeated lines, components and leaks against brute force."""

import random

import pytest
from xxhash import xxh64_intdigest

from reviewlake.llm import components, decontamination, simhash

DOC = "doc_id long, text string, note string"


def sentence(rng, n):
    return " ".join(rng.choice("amber birch cedar delta ember fjord grove heath islet knoll lagoon meadow".split()) + str(rng.randrange(90)) for _ in range(n))


def groups(nodes, linked):
    """Least reachable node by plain union-find."""
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in linked:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (100, 101)]
    found = {r.node: r.component for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups({n for pair in links for n in pair}, links)
    assert components.connected(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_every_pair_in_the_radius_meets_in_a_table(radius):
    rng = random.Random(radius)
    for _ in range(3000):
        flips = sum(1 << i for i in rng.sample(range(64), radius))
        assert any(not flips & mask for mask in simhash.covering_masks(radius))


@pytest.mark.parametrize("bucket", [4096, 2])
def test_near_duplicates_equal_brute_force(spark, bucket):
    """A bucket limit of 2 sends the same groups through the search for very large buckets."""
    rng = random.Random(5)
    texts = [None, "", " \t ", "One two", "one TWO", "Ünë two"]
    for _ in range(12):
        base = sentence(rng, 120).split()
        for _ in range(rng.randrange(1, 7)):
            changed = list(base)
            for _ in range(rng.randrange(0, 4)):
                changed[rng.randrange(120)] = "other"
            texts.append(" ".join(changed))
    rows = [(i + 3, t, "x") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOC), bucket=bucket).collect()}
    bits = {i: simhash.simhash((t or "").encode()) & (1 << 64) - 1 for i, t, _ in rows}
    linked = [(a, b) for a in bits for b in bits if a < b and (bits[a] ^ bits[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in found.items()} == groups(bits, linked)
    assert all(found[i].fingerprint == f"{b:016x}" for i, b in bits.items())


@pytest.mark.parametrize("bucket", [4096, 1])
def test_links_across_the_highest_bit(spark, bucket):
    rng = random.Random(8)
    pairs = []
    for flips in [[63], [63, 0], [63, 62], [63, 5, 40], [63, 1, 2]] * 4:
        bits = rng.getrandbits(64)
        pairs.append([b - (b >> 63 << 64) for b in (bits, bits ^ sum(1 << i for i in flips))])
    frame = spark.createDataFrame([(b,) for pair in pairs for b in pair], "bits long")
    links = [(r.a, r.b) for r in simhash.near_links(frame, bucket=bucket).collect()]
    nodes = {b for pair in pairs for b in pair}
    assert groups(nodes, links) == groups(nodes, pairs)


def test_one_document_of_each_group_stays(spark):
    same = "the same words in both texts here"
    rows = [(1, same, "a"), (1, same, "b"), (2, same.upper(), "c"), (3, "something else entirely, with other words", None)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, DOC))
    assert kept.columns == ["doc_id", "text", "note"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert simhash.first_of_each_group(spark.createDataFrame([], DOC)).count() == 0


def test_unrelated_texts_with_null_and_repeated_ids_stay(spark):
    rng = random.Random(3)
    a, b, c, d, e = (sentence(rng, 40) for _ in range(5))
    rows = [(1, a, None), (None, a.upper(), None), (None, b, None), (None, c, None), (None, c, None), (2, d, None), (2, e, None), (3, d.upper(), None)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, DOC)).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("1", a), ("None", b), ("None", c), ("2", d), ("2", e)])


def word_bits(line):
    """SimHash over the different words of a line, bit by bit."""
    hashes = [xxh64_intdigest(w, 42) for w in set(line.split())]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def distance(x, y):
    row = list(range(len(y) + 1))
    for i, c in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return row[-1]


# Questions made up for the test.
APPLES = "If Anna buys 12 apples for 5 dollars and then sells 12 apples to her friend Boris, how many dollars does Anna have left over?"


def test_leaks_with_other_numbers_and_names(spark):
    benchmark = spark.createDataFrame([(1, APPLES), (2, "Name the capital"), (3, None), (4, "")], "item_id long, text string")
    retold = APPLES.replace("12", "30").replace("Anna", "Clara").replace("Boris", "David").replace("dollars", "euros", 1)
    mixed_up = APPLES.replace("12", "30", 1).replace("Anna", "Clara", 1)
    rows = [
        (1, f"Some words before. {APPLES} And after.", "x"), (2, f"Look: {retold}", "x"), (3, f"Look: {mixed_up}", "x"),
        (4, "If Anna buys pears, nothing of this is a leak.", "x"), (5, None, "x"), (6, "", "x"), (7, "so name the capital", "x"), (8, "name the capital", "x"),
        (1, "a second row with this id", "x"),
    ]
    documents = spark.createDataFrame(rows, DOC)
    found = {(r.doc_id, r.item_id): r.same_slots for r in decontamination.leaks(documents, benchmark).collect()}
    assert found == {(1, 1): True, (2, 1): False, (7, 2): True, (8, 2): True}
    clean = decontamination.clean_documents(documents, benchmark)
    assert clean.columns == documents.columns
    assert sorted(r.doc_id for r in clean.collect()) == [1, 3, 4, 5, 6]
    assert decontamination.clean_documents(documents, benchmark.limit(0)).count() == len(rows)


def found_pairs(spark, items, texts):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOC)
    return {(r.doc_id, r.item_id): r.same_slots for r in decontamination.leaks(documents, benchmark).collect()}


def test_leaks_in_capitals(spark):
    texts = [f"SOME WORDS BEFORE. {APPLES.upper()} AND AFTER.", APPLES.upper().replace("12", "30"), APPLES.title(), "OTHER WORDS IN CAPITALS " * 9]
    assert found_pairs(spark, [APPLES], texts) == {(0, 0): True, (1, 0): False, (2, 0): True}


def test_leaks_with_coinciding_values_and_inserted_words(spark):
    """Questions made up for the test."""
    smith = "Yesterday Anna Smith went to the market with a basket of pears and on the way back home she met the sister of Anna Smith again"
    texts = [
        APPLES.replace("12", "7").replace("for 5", "for 7"), smith.replace("pears", "ripe pears"),
        smith.replace("Anna Smith", "Clara Jones").replace("pears", "ripe pears"),
        f"{APPLES.replace('12', '30', 1).replace('Anna', 'Clara', 1)} {'More words. ' * 20} {APPLES.replace('12', '40')}",
        smith.replace("Anna Smith again", "Clara Jones again").replace("Yesterday Anna", "Yesterday Berta"),
    ]
    assert found_pairs(spark, [APPLES, smith], texts) == {(0, 0): False, (1, 1): True, (2, 1): False, (3, 0): False}


def test_short_leaks(spark):
    """Questions made up for the test."""
    items = ["Name the capital", "What is the tallest mountain", "42", "Who wrote the first long novel"]
    texts = [
        "First question: Name the capital of France and two rivers", "Question: What is the tallest mountain on earth?",
        "There are 17 of them in all the rooms here", "There are 42 of them in all the rooms here", "Really? Who wrote the first long novel?",
    ]
    assert found_pairs(spark, items, texts) == {(0, 0): True, (1, 1): True, (3, 2): True, (4, 3): True}
