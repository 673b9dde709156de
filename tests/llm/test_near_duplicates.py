import itertools
import random

from riverbed.llm import near_duplicates
from riverbed.llm.components import connect
from riverbed.llm.scratch import Scratch


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def groups_by_brute_force(texts, percent, width):
    """Compare all pairs of full shingle sets and follow the links."""
    sets = {i: shingles(t, width) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def found(df, percent, width):
    rows = near_duplicates.near_duplicate_groups(df, similarity_percent=percent, width=width).collect()
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def made_up_texts():
    """Copies with small changes, chains of them, a passage that most texts share, and short texts."""
    rng = random.Random(11)

    def word():
        return "".join(rng.choice("abcdefgh") for _ in range(4))

    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 12, 60, 200]))] + passage * rng.choice([0, 1])
        texts.append(base)
        for _ in range(rng.choice([0, 3, 8])):
            base = list(base)
            base[rng.randrange(len(base))] = word()
            texts.append(base)
    texts += [[], ["one"], ["one"], ["ONE"], ["one", "two"], passage, passage + [word()]]
    rng.shuffle(texts)
    return {i: "  ".join(t) for i, t in enumerate(texts)} | {900: None, 901: " \t\n"}


def test_groups_equal_brute_force(table):
    texts = made_up_texts()
    df = table([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, component_id int")
    assert found(df, 85, 3) == groups_by_brute_force(texts, 85, 3)
    assert found(df, 80, 5) == groups_by_brute_force(texts, 80, 5)


def test_large_group_of_alike_texts(table):
    """Members that resemble some of the group but not all of it still join it."""
    rng = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    df = table(list(texts.items()), "doc_id long, text string")
    assert found(df, 85, 3) == groups_by_brute_force(texts, 85, 3)


def far_edits():
    """Edits of one text, most of them too far from it to be linked, some linked with each other; made up for the test."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]

    def edited(words, changes):
        words = list(words)
        for _ in range(changes):
            place = rng.randrange(len(words))
            words[place : place + rng.choice([0, 1, 1, 2])] = [f"x{rng.randrange(10**6)}"] * rng.choice([0, 1, 1])
        return words

    texts = [base] + [edited(base, rng.randrange(1, 9)) for _ in range(120)]
    texts += [edited(rng.choice(texts), rng.randrange(1, 4)) for _ in range(60)]
    return {i: " ".join(t) for i, t in enumerate(texts)}


def test_members_unlike_the_hub_meet_by_their_differences(table):
    texts = far_edits()
    df = table(list(texts.items()), "doc_id long, text string")
    for percent, width in ((85, 3), (80, 5), (93, 2)):
        expected = groups_by_brute_force(texts, percent, width)
        assert len({group for _, group in expected.values()}) > 20
        assert found(df, percent, width) == expected


def test_odd_rows(table):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (3, "something else altogether here now")]
    result = near_duplicates.near_duplicate_groups(table(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in result) == [(0, 0, True), (3, 3, True), (3, 3, True), (3, 3, True), (4, 3, False)]
    assert near_duplicates.near_duplicate_groups(table([], "doc_id long, text string")).count() == 0


def test_groups_of_the_tables(spark, sf):
    rows = near_duplicates.document_groups(spark, sf).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    sets = {i: shingles(t, 3) for i, t in texts.items()}
    by_shingle, links = {}, set()
    for i, own in sets.items():
        for s in own:
            by_shingle.setdefault(s, []).append(i)
    shared = {}
    for ids in by_shingle.values():
        for pair in itertools.combinations(sorted(ids), 2):
            shared[pair] = shared.get(pair, 0) + 1
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n)]
    group = {r.doc_id: r.component_id for r in rows}
    assert links and all(group[a] == group[b] for a, b in links)
    linked = {i for pair in links for i in pair}
    assert all(r.kept and r.component_id == r.doc_id for r in rows if r.doc_id not in linked)
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in rows)


def test_components_of_chains_and_stars(spark, table):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 230)] + [(230, 229), (7, 7)]
    rows = connect(table(chain + star, "a long, b long"), Scratch(spark, "test_components")).collect()
    assert {r.id: r.component for r in rows} == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 231)]}


def test_new_links_join_known_components(spark, table):
    scratch = Scratch(spark, "test_components")
    known = connect(table([(1, 2), (2, 3), (10, 11), (20, 21)], "a long, b long"), scratch)
    rows = connect(table([(3, 11), (30, 21), (5, 6), (1, 3), (7, 7)], "a long, b long"), scratch, known).collect()
    assert sorted(rows) == [(1, 1), (2, 1), (3, 1), (5, 5), (6, 5), (10, 1), (11, 1), (20, 20), (21, 20), (30, 20)]
    assert sorted(connect(table([(1, 3)], "a long, b long"), scratch, known).collect()) == sorted(known.collect())


def test_later_rounds_start_from_the_groups_so_far(spark, table):
    """Once all groups are found, the rounds that look for more links do not connect the old ones again."""
    texts = [(i, f"{i % 20} " + " ".join(f"w{i % 20}x{j}" for j in range(60)) + f" end{i // 20}") for i in range(80)]
    spark.sparkContext.setJobGroup("near duplicates of twenty groups", "")
    try:
        groups = near_duplicates.near_duplicate_groups(table(texts, "doc_id long, text string")).collect()
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("near duplicates of twenty groups")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r.doc_id: r.component_id for r in groups} == {i: i % 20 for i in range(80)}
    assert len(jobs) < 150
