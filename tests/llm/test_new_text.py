"""Repeated passages, collocations and the conversation tree, each against a plain count of small rows."""

import collections
import hashlib
import random
import re

from reviewlake.llm import phrases, prefix_trie, repeated_spans

#: All rows here are made up for the tests.
SPAN = repeated_spans.SPAN


def made_texts(rng, n):
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6))) for _ in range(60)]
    text = lambda k: " ".join(rng.choice(words) for _ in range(k))
    common, rows = text(20), []
    for _ in range(n):
        kind, more = rng.random(), text(rng.randrange(60))
        if kind < 0.3 and rows:
            source = rng.choice(rows)[1]
            start = rng.randrange(len(source) + 1)
            more += source[start:start + rng.randrange(30, 200)] + text(3)
        elif kind < 0.6:
            more = text(5) + common + text(5)
        elif kind < 0.65:
            more = "a" * rng.randrange(40, 400)
        rows.append((rng.randrange(n), more))
    return rows + [(None, common), (None, common + "x"), (3, None), (7, ""), (1, "\0" * 70), (2, "b" + "\0" * 60), (5000, "z" * 300_000 + common)]


def without_repeats(rows):
    rows = [(float("inf") if i is None else i, (text or "").encode()) for i, text in rows]
    first = {}
    for i, text in rows:
        for p in range(len(text) - SPAN + 1):
            first[text[p:p + SPAN]] = min(first.get(text[p:p + SPAN], i), i)
    for i, text in rows:
        gone = {q for p in range(len(text) - SPAN + 1) if first[text[p:p + SPAN]] < i for q in range(p, p + SPAN)}
        yield i, bytes(b for p, b in enumerate(text) if p not in gone), len(text), len(gone), sum(p - 1 not in gone for p in gone)


def test_repeats_are_cut_to_the_byte(spark):
    rows = made_texts(random.Random(5), 300)
    documents = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, chunk long, trigger string")
    expected = sorted(without_repeats(rows))
    for options in ({}, {"chunk_bytes": 3000, "many": 5}):
        found = repeated_spans.remove_repeats(documents, **options).collect()
        assert sorted((float("inf") if r[0] is None else r[0], bytes(r[1]), *r[2:]) for r in found) == expected
    assert repeated_spans.remove_repeats(documents.limit(0)).count() == 0


def plain_collocations(rows, least, reported):
    times, total = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").replace("A", "a").replace("B", "b")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            times.update((lang, tuple(words[i:i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found, covering = {k: n for k, n in times.items() if len(k[1]) > 1 and n >= least}, collections.Counter()
    for (lang, words), n in found.items():
        for inner in (words[:2], words[1:]) if len(words) == 3 else ():
            covering[lang, inner] = max(covering[lang, inner], n)
    best = collections.defaultdict(list)
    for (lang, words), a in found.items():
        if not covering[lang, words] or 100 * covering[lang, words] < 50 * a:
            sides = [(times[lang, words[:k]], times[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((10 ** 6 * a * a // (x * y), k) for k, (x, y) in enumerate(sides))
            best[lang].append((-score, -a, " ".join(words).encode(), *sides[k]))
    for lang, ranked in best.items():
        for rank, (score, a, phrase, x, y) in enumerate(sorted(ranked)[:reported], 1):
            yield lang, rank, phrase.decode(), -a, x, y, total[lang], -score


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(2)
    vocabulary = ["A", "b", "Éa", "c\0", "dd", "B", "e", "f-g", "h", "i", "jj", "k"]
    rows = [("".join(rng.choice(vocabulary[:rng.randrange(2, 13)]) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "?!"])
                     for _ in range(rng.randrange(60))), rng.choice(["en", "en", None, "", "x"])) for _ in range(300)]
    rows += [(None, "en"), ("", None), ("a b " * 70_000, "en"), ("long" * 50_000, "x")] + [("one two three", "y")] * 12
    documents = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int")
    # A tiny sample proposes little, and a tiny bitmap proposes too much; neither changes the result.
    for options in ({}, {"sample_bytes": 2000}, {"map_bits": 256}):
        found = phrases.collocations(documents, reported=40, **options).collect()
        assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, 10, 40))
    assert phrases.collocations(documents.limit(0)).count() == 0


def plain_tree(talks):
    members, ends, children, nodes = (collections.defaultdict(list), collections.defaultdict(list), collections.defaultdict(set), {})
    for conv, turns in talks.items():
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    for top in sorted(members, key=len, reverse=True):
        below = [nodes[c] for c in children[top]]
        own = (len(members[top]) - 1) * len(top[-1][1].encode()) if top else 0
        ids = ",".join(map(str, sorted(ends[top])))
        nodes[top] = (
            min(members[top]), len(top), min(members[top[:-1]]) if top else None, len(members[top]), len(below),
            sum(n[5] for n in below) or 1, own + sum(n[6] for n in below), hashlib.sha256(ids.encode()).hexdigest())
    return sorted(nodes.values(), key=str)


def test_tree_of_shared_beginnings(spark):
    rng, talks = random.Random(4), {}
    for conv in range(700):
        turns = [(rng.choice(["user", ""]), rng.choice("ab")) for _ in range(rng.randrange(7))]
        if conv % 3 == 0:  # many first turns, and one conversation that a third of all are
            turns = [("user", f"é{conv}"), ("user", "x")] if conv % 2 else [("user", "same"), ("", "")]
        talks[conv - 5] = tuple(turns)
    talks[2000] = tuple(("user", str(i)) for i in range(1500))
    rows = [(conv, i or None, role or None, text or None, 0) for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", 0))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key long")
    expected = plain_tree({conv: turns for conv, turns in talks.items() if turns})
    for options in ({}, {"tree_bytes": 1500}, {"tree_bytes": 1}):
        found = prefix_trie.prefix_trie(prefix_trie.gathered(table), **options).collect()
        assert sorted(map(tuple, found), key=str) == expected
    assert prefix_trie.prefix_trie(prefix_trie.gathered(table.limit(0))).count() == 0
