"""The training-data operators against plain versions of themselves, on small rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import common, line_duplicates, main_text, near_duplicates, nearest, packing, page_layouts, perspectives
from tidemark.llm import quality_model, quality_rules, sentence_pieces, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, WORDS = f"{FOLDER}/piece_bpe_32k.model", f"{FOLDER}/word_bpe_49k.json"
PARTS = ["a", "the", "b", " ", "  ", "\n", "\n\n", "▁", "é", "\t", "ing", ".", "日本", "<s>", "12", " the", " \n", "ﷺ", "x" * 70, "<|endoftext|>", "\xa0"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string, name string"


@pytest.fixture(scope="module")
def session(spark):
    return common.prepare(spark)


def documents(session, texts):
    """Documents with ids from 0, a null id, a repeated row, and columns that operators use as names themselves."""
    rows = [(i, t, "en", "h", 1, "k", "r", "n") for i, t in enumerate(texts)]
    return session.createDataFrame(rows + [(None, "no id here", None, None, None, None, None, None)] + rows[:1], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def odd_texts():
    random.seed(1)
    return ["", None, " \n\t", "word " * 5000] + ["".join(random.choices(PARTS, k=random.randint(0, 9))) for _ in range(400)]


def test_token_counts_and_encoding_equal_the_library(session, odd_texts):
    frame = documents(session, odd_texts)
    encode = sentence_pieces.model(PIECES).encode
    counted = token_counts.count_tokens(frame, PIECES, 100).where("doc_id is not null").collect()
    assert len(counted) == len(odd_texts) + 1
    for row in counted:
        text = odd_texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), len(encode(text)), len(encode(text)) > 100)
    decoded = sentence_pieces.decode_documents(sentence_pieces.encode_documents(frame, PIECES), PIECES).collect()
    assert len(decoded) == len(odd_texts) + 2
    for row in decoded:
        text = "no id here" if row.doc_id is None else odd_texts[row.doc_id] or ""
        assert row.ids == encode(text) and row.text == text.replace("▁", " ")


def test_encoding_moves_no_text_between_tasks(session):
    plan = sentence_pieces.encode_documents(documents(session, ["a text"]).coalesce(1), PIECES)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "CoGroup" not in plan and "Join" not in plan


def test_packing_places_every_token_once(session, odd_texts):
    from tokenizers import Tokenizer

    placed = packing.pack_documents(documents(session, odd_texts), WORDS, capacity=64).collect()
    encode = Tokenizer.from_file(WORDS).encode
    lengths, sequences = {}, {}
    for row in placed:
        if row.doc_id:
            lengths[row.doc_id] = lengths.get(row.doc_id, 0) + row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert lengths == {i: len(encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(odd_texts) if i}
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == list(ends[:-1]) and ends[-1] <= 64
    assert len(sequences) <= sum(r.length for r in placed) / 64 * 1.02 + 1


def test_near_duplicates_equal_all_pairs(session):
    random.seed(4)
    texts = ["", None, "One two", "one  TWO", "x y z"]
    for _ in range(12):
        words = [f"w{random.randrange(400)}" for _ in range(60)]
        for _ in range(random.choice([1, 2, 25])):
            copy = list(words)
            for _ in range(random.randrange(3)):
                copy[random.randrange(60)] = "new"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicate_groups(documents(session, texts)).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


def test_trees_take_tokens_in_orders_of_their_own(session):
    # The tokens of this class are their own numbers.
    tokens = np.arange(near_duplicates.TOKENS, dtype="<u4").tobytes()
    trees = session.createDataFrame([(t, tokens) for t in range(near_duplicates.TREES)], "tree int, tokens binary")
    places = range(1, near_duplicates.TOKENS)
    rows = trees.select("tree", *[near_duplicates.deeper_token(i).alias(f"t{i}") for i in places]).collect()
    orders = [[row.tree] + [int.from_bytes(row[f"t{i}"], "little") for i in places] for row in rows]
    assert all(sorted(x) == list(range(near_duplicates.TOKENS)) for x in orders)
    assert all(len({x[i] for x in orders}) == len(orders) for i in range(4))


def test_near_duplicates_within_a_family_of_similar_texts(session):
    # Made-up texts of one template: any two overlap by 58 percent, the two of a pair by 79.
    template = [f"t{i}" for i in range(60)]
    texts = [" ".join(template + [f"p{i // 2}x{j}" for j in range(11)] + [f"o{i}x{j}" for j in range(9)]) for i in range(2400)]
    found = near_duplicates.near_duplicate_groups(documents(session, texts)).where("doc_id is not null").collect()
    assert {x.doc_id: x.component_id for x in found} == {i: i - i % 2 for i in range(2400)}


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_repeated_lines_equal_a_plain_loop(session):
    random.seed(5)
    texts = ["\n".join(" ".join(random.choices("abcd", k=random.randint(0, 7))) for _ in range(random.randint(0, 5))) for _ in range(200)]
    expected, seen = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            words = line.split()
            if not words or not any(words == x or min(len(words), len(x)) >= 4 and one_edit_apart(words, x) for x in seen):
                kept.append(line)
            seen += [words] if words else []
        expected.append("\n".join(kept))
    found = line_duplicates.remove_duplicate_lines(documents(session, texts), min_edit_words=4)
    assert found.columns == DOCUMENTS.replace(",", "").split()[::2] + ["n_removed_lines"]
    assert {r.doc_id: r.text for r in found.where("doc_id is not null").collect()} == dict(enumerate(expected))


def test_quality_rules(session):
    random.seed(6)
    own = lambda: " ".join(f"w{random.randrange(10**6)}" for _ in range(30))
    shared = " ".join(f"menu{i}" for i in range(40))
    texts = [own() + "\n" + own() for _ in range(60)] + [shared + f"\nown{i} words" for i in range(30)] + ["", None, "a b c d e f g h " * 9]
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents(session, texts)).collect()}
    assert all(rows[i].kept for i in range(60))
    assert [rows[i].kept for i in range(60, 90)].count(True) == 1 and rows[61].n_common_words + rows[62].n_common_words >= 40
    assert rows[90].base_failed and rows[91].base_failed and rows[92].n_repeat_words == 72 and not rows[92].kept
    text = "Ab é#\nab é#\n  \nAb é#"
    assert quality_rules.measures(text.encode())[:5] == (6, 12, 3, 1, 0)


def test_repeated_words_equal_a_plain_count():
    random.seed(7)
    for _ in range(200):
        words = [random.choice("ab") for _ in range(random.randint(0, 60))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert quality_rules.repeated_words([w.encode() for w in words]) == len(covered)


def test_quality_scores_on_held_out_documents(spark, session):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    frame, labels = (common.read(spark, folder, x) for x in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    scored = quality_model.score_quality(frame, labels.where(~held_out)).join(labels.where(held_out), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.95
    nothing = quality_model.score_quality(frame.limit(5), labels.limit(0)).collect()
    assert len(nothing) == 5


def test_quality_is_learnt_from_every_labelled_document(session):
    # Made-up texts: the few poor ones have the last ids in the order of hashes.
    ids = [r.id for r in session.range(12_300).orderBy(F.xxhash64("id")).collect()]
    frame = session.createDataFrame([(i, "so so so so" if n >= 12_000 else "One, two and three.") for n, i in enumerate(ids)], "doc_id long, text string")
    labels = session.createDataFrame([(i, int(n < 12_000)) for n, i in enumerate(ids)], "doc_id long, quality int")
    scored = quality_model.score_quality(frame, labels)
    assert {(r.doc_id, r.predicted) for r in scored.collect()} == {(i, int(n < 12_000)) for n, i in enumerate(ids)}


def test_nearest_neighbours_against_all_distances(session):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 8)).round(2)
    vectors[100:400] = vectors[100]  # one very common vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(2000, None), (2100, [0.0] * 8), (2200, [float("nan")] * 8), (None, [1.0] * 8)]
    found = nearest.nearest_neighbours(session.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)).collect()
    stored, hits = vectors.astype(np.float32).astype(float), 0
    for query in range(0, 1500, 100):
        distances = np.sqrt(((stored - stored[query]) ** 2).sum(axis=1))
        distances[query] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in own] == list(range(1, 11)) and all(s == distances[i] for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(np.lexsort((np.arange(1500), distances))[:10]))
    assert len(found) == 150 and hits >= 0.9 * 150


def test_perspectives(session):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, "ann", "<|im_end|>"), (None, 1, "ann", "x"), (2, None, "ann", "x"), (3, 0, "system", "x")]
    rows = perspectives.rotate_perspectives(session.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.speaker, r.n_turns) for r in rows} == {(1, "ann", 4), (1, "bob", 4)}
    ann = next(r for r in rows if r.speaker == "ann")
    assert ann.text == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
                        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>assistant\n< |im_end|><|im_end|>\n")
    assert [ann.text[s.start : s.end] for s in ann.learnt] == ["Hi<|im_end|>\n", "< |im_end|><|im_end|>\n"]


def test_perspectives_of_like_names_and_long_dialogues(session):
    # Made-up turns of speakers whose names differ in one sign only.
    names = ["Ann Lee", "Ann_Lee", "Ann+Lee"]
    turns = session.createDataFrame([(1, i, names[i % 3], str(i)) for i in range(600)], "conv_id long, turn long, role string, text string")
    rows = perspectives.rotate_perspectives(turns).collect()
    assert sorted((r.speaker, r.n_turns, len(r.learnt)) for r in rows) == sorted((n, 600, 200) for n in names)
    assert all(len({x.split("\n")[0] for x in r.text.split("<|im_start|>")[1:]}) == 3 for r in rows)
    assert len(perspectives.rotate_perspectives(turns, part_turns=512).collect()) == 6


def test_main_text_of_pages(spark, session):
    pages = common.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "pages").limit(150)
    trees = main_text.fit_trees(pages, 100, 300)
    texts = [text for row in pages.collect() for _, text, _ in main_text.Page(row.html).blocks if len(text) > 40]
    random_pages, right = random.Random(9), []
    for _ in range(100):
        page = main_text.Page(page_layouts.practice_page(texts, random_pages))
        kept = main_text.kept_blocks(page, trees.chance(main_text.node_features(page)))
        right.append(kept == [text for node, text, _ in page.blocks if page.marks[node] == "1"])
    assert np.mean(right) > 0.8
    empty = main_text.Page("")
    assert main_text.kept_blocks(empty, trees.chance(main_text.node_features(empty))) == []


def test_formulas_breaks_and_open_comments_in_pages():
    def blocks(html):
        return [text for _, text, _ in main_text.Page(html).blocks]

    assert blocks("<p>If <math><mi>x</mi> <mo>&gt;</mo> <mn>2</mn><annotation>x > 2</annotation></math> stop.<br>Go <svg><text>logo</text></svg>on.</p>") == ["If x > 2 stop.", "Go on."]
    assert blocks("<p>one</p><!-- note ><p>two</p><a href='x") == ["one", "two"]


def test_empty_tables(session):
    none = documents(session, ["x"]).limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert line_duplicates.remove_duplicate_lines(none).count() == 0
    assert quality_rules.apply_quality_rules(none).count() == 0
    assert packing.pack_documents(none, WORDS).count() == 0
    assert sentence_pieces.encode_documents(none, PIECES).count() == 0
    assert nearest.nearest_neighbours(session.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
