"""Text jobs against brute force, exact round trips and held-out texts, on small made-up rows.

``ODD`` holds the rows that trip text code up: NULLs, empty and blank texts,
repeated rows, equal ids, a long text, and columns named like internal ones.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from marquee.llm import curves, language, lengths, lines, markov, mixing, packing, quality, repeats, simhash, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _id string, chunk string, row string"
WORDS = ("the the the of of and and to to in a is that river stone walks under green lamp seven house open bridge water "
         "morning letter garden carries small window teacher paper winter road speaks quiet table market always bread "
         "north finds child story field ship makes silver answer music turns long hill night friend market").split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))


TEXTS = {i: prose(i, 30 + 10 * i) for i in range(12)}
ODD = [(i, t, "en", f"s{i % 3}") for i, t in TEXTS.items()] + [
    (20, TEXTS[3], "en", "s1"), (21, TEXTS[3] + " more", "en", "s1"), (21, TEXTS[3] + " more", "en", "s1"),
    (22, None, None, None), (23, "", "en", ""), (24, " \n\t ", "en", "s0"), (None, TEXTS[5], "en", None),
    (None, "ÉTÉ\x00 \x0b12 34!", None, "s2"), (25, "lamp " * 6000, "en", "s0"), (26, "x" * 300, "en", "s1"),
    (27, "\x00" * 120 + prose(7, 20), "en", "s2"), (28, "\x00" * 90 + prose(8, 20), "en", "s2")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, 1, "a", "b", "c") for r in ODD], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_are_cut_to_the_byte(docs, nothing):
    seen, want = {}, Counter()
    order = lambda r: math.inf if r[0] is None else r[0]
    for r in ODD:
        t = (r[1] or "").encode()
        for k in range(len(t) - 49):
            seen[t[k:k + 50]] = min(seen.get(t[k:k + 50], math.inf), order(r))
    for r in ODD:
        t = (r[1] or "").encode()
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if seen[t[k:k + 50]] < order(r):
                gone[k:k + 50] = b"\1" * 50
        rest = bytes(c for c, g in zip(t, gone) if not g)
        want[r[0], len(t), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]),
             hashlib.sha256(rest).hexdigest(), rest] += 1
    got = Counter((*r[:5], bytes(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert got == want
    assert repeats.remove_repeats(nothing).count() == 0


def test_languages_are_learned(spark, docs, nothing):
    # Made-up texts: each "language" has its own syllables.
    rng, parts = random.Random(1), {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "eit"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(60))
    rows = [(i, text(lang), lang) for i in range(60) for lang in parts]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.fit_languages(labelled.where("doc_id < 40"))
    held_out = language.predict_languages(labelled.where("doc_id >= 40"), network).collect()
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.95
    found = {r.doc_id: r for r in language.predict_languages(docs, network).collect()}
    assert {found[i].lang_pred for i in (22, 23, 24)} == {"und"} and all(0 <= r.score <= 1 for r in found.values())
    assert language.predict_languages(nothing, language.fit_languages(nothing)).count() == 0


def test_copies_of_a_text_do_not_crowd_out_others_in_training(spark):
    rows = [(prose(i, 60), "en" if i % 2 else "de") for i in range(12)]
    fit = lambda texts: language.fit_languages(spark.createDataFrame(texts, "text string, lang string"), per_language=4)
    once, often = fit(rows), fit([(t, lang) for i, (t, lang) in enumerate(rows) for _ in range(1 + 9 * (i % 3))])
    assert all(np.array_equal(a, b) for a, b in zip(once.parameters(), often.parameters(), strict=True))


def test_huge_and_tiny_vectors_have_neighbours(spark):
    # Vectors made up for the test: the squares of most components don't fit a double.
    rng = np.random.default_rng(4)
    plain = rng.normal(size=(60, 8))
    scaled = plain * 10.0 ** rng.choice([-200, 0, 200], (60, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(scaled)], "vec_id long, embedding array<double>")
    unit = plain / np.linalg.norm(plain, axis=1, keepdims=True)
    got = curves.nearest(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect()
    want = [(q, i) for q in (0, 20, 40) for i in np.argsort(-unit @ unit[q]) if i != q]
    assert [(r.query_id, r.vec_id) for r in got] == [pair for q in (0, 20, 40) for pair in [p for p in want if p[0] == q][:5]]
    assert all(abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12 for r in got)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    data = {i: rng.normal(size=8).round(3).tolist() for i in range(300)}
    data |= {i: data[0] for i in range(300, 330)}
    odd = [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (None, data[1]), (450, [1.0, 2.0])]
    table = spark.createDataFrame([*data.items(), *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in curves.nearest(table, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in data.items()}
    for q in range(0, 301, 50):
        best = sorted((i for i in data if i != q), key=lambda i: (-round(float(unit[q] @ unit[i]), 12), i))[:5]
        assert got[q] == best
    assert 450 not in got and curves.nearest(table.limit(0), "vec_id % 50 = 0").count() == 0


def test_recall_holds_when_the_table_outgrows_the_blocks(spark):
    data = np.random.default_rng(5).normal(size=(8000, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = curves.nearest(table, "vec_id % 50 = 0", setup=curves.Curves(block=32)).collect()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    score = unit[::50] @ unit.T
    score[np.arange(160), np.arange(0, 8000, 50)] = -2
    best = {(50 * q, i) for q, row in enumerate(np.argsort(-score, axis=1)[:, :5].tolist()) for i in row}
    assert len(got) == 800 and len(best & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * 800


def test_packing_keeps_every_token_once(docs, nothing):
    from tokenizers import Tokenizer

    path = tokens.vocabulary_file()
    encoder, want = Tokenizer.from_file(path), Counter()
    for doc_id, text, *_ in ODD:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start:start + 4096], "<u4")
            want[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    rows = packing.pack_documents(docs, path).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096 and len(filled) == -(-sum(filled.values()) // 4096)
    assert packing.pack_documents(nothing, path).count() == 0


def test_markers_of_the_vocabulary_are_single_tokens():
    from tokenizers import Tokenizer

    path = tokens.vocabulary_file()
    # Made-up texts with markers as web text can hold them.
    texts = ["One text.<|endoftext|>Next one", "plain, text.", "", "<|startoftext|><|endoftext|>", "A <|ENDOFTEXT|> b.", "<|endoftext"]
    with open(path) as file:
        got = tokens.WordEncoder(file.read()).encode([t.encode() for t in texts]).to_pylist()
    encoder = Tokenizer.from_file(path)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [encoder.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("seed", range(5))
def test_packing_plan_fills_bins(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(30)}
    used, placed = Counter(), Counter()
    for p in packing.plan_packing(counts, 100):
        placed[p.length] += p.count
        for n in range(p.count):
            used[p.sequence + n // p.each] += p.length
    assert placed == Counter(counts) and max(used.values()) <= 100
    assert len(used) <= 1.25 * sum(k * n for k, n in counts.items()) / 100 + sum(n for k, n in counts.items() if k > 66)


def test_scores_are_probabilities(docs, nothing):
    train = [[*(w.decode() for w in (t or "").encode().lower().split()), "\n"] for i, t, *_ in ODD if i is not None and i < 10]
    counts = Counter(w for t in train for w in t)
    total, kinds = sum(counts.values()), len(counts)
    rows = markov.score_texts(docs.selectExpr("doc_id", "text", "doc_id < 10 as learn"), "learn").collect()
    assert len(rows) == len(ODD) and {r.train_tokens for r in rows} == {total}
    texts = {i: t for i, t, *_ in ODD if i is not None}
    for r in rows:
        if r.doc_id is not None:
            own = [*(w.decode() for w in (texts[r.doc_id] or "").encode().lower().split()), "\n"]
            base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
            assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
            assert r.base_score == pytest.approx(base) and r.score <= 0
    assert markov.score_texts(nothing.selectExpr("doc_id", "text", "true as learn"), "learn").count() == 0


def test_forward_pass_sums_over_all_paths():
    model = markov.Hmm.first(np.array([5.0, 2.0, 1.0]))
    model = model.expected(markov.segments([np.array([0, 1, 2, 0, 0]), np.array([1])])).updated(np.array([5.0, 2.0, 1.0]))
    state = model.start * model.emit[2]
    for symbol in (0, 1, 1):
        state = state @ model.move * model.emit[symbol]
    one, two = model.log10([np.array([0]), np.array([2, 0, 1, 1])])
    assert two == pytest.approx(math.log10(state.sum())) and one == pytest.approx(math.log10(model.start @ model.emit[0]))


def test_expected_counts_match_all_paths():
    rng = np.random.default_rng(2)
    counts = np.array([5.0, 2.0, 1.0])
    model = markov.Hmm.first(counts)
    runs = [rng.integers(0, 3, n) for n in (1, 3, 4)]
    found = model.expected(markov.segments(runs))
    start, move, emit, log = np.zeros(markov.STATES), np.zeros((markov.STATES,) * 2), np.zeros((3, markov.STATES)), 0.0
    for run in runs:
        paths = np.stack(np.meshgrid(*[range(markov.STATES)] * len(run), indexing="ij"), -1).reshape(-1, len(run))
        weight = model.start[paths[:, 0]] * model.emit[run[0], paths[:, 0]]
        for t in range(1, len(run)):
            weight = weight * model.move[paths[:, t - 1], paths[:, t]] * model.emit[run[t], paths[:, t]]
        log += math.log10(weight.sum())
        weight /= weight.sum()
        np.add.at(start, paths[:, 0], weight)
        for t in range(len(run)):
            np.add.at(emit[run[t]], paths[:, t], weight)
            if t:
                np.add.at(move, (paths[:, t - 1], paths[:, t]), weight)
    for a, b in ((found.start, start), (found.move, move), (found.emit, emit), (found.log, log)):
        assert np.allclose(a, b)


def test_simhash_groups_match_brute_force(docs, nothing):
    def fingerprint(text):
        own = (text or "").encode().lower().split()
        runs = [b" ".join(own[k:k + 3]) for k in range(max(len(own) - 2, 1))] if own else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(i, fingerprint(t)) for i, t, *_ in ODD]
    group = list(range(len(rows)))
    for _ in rows:
        for a, (_, x) in enumerate(rows):
            for b, (_, y) in enumerate(rows):
                if (x ^ y).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, f"{f:016x}", least[g]) for (i, f), g in zip(rows, group))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == want
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_document_of_each_group_stays(docs, spark):
    groups, ids = {}, lambda i: math.inf if i is None else i
    for r in simhash.near_duplicates(docs).collect():
        groups.setdefault((r.component_id, None if r.component_id is not None else r.fingerprint), []).append(r.doc_id)
    want = Counter(min(g, key=ids) for g in groups.values())
    assert Counter(r.doc_id for r in simhash.one_per_group(docs).collect()) == want
    same_id = spark.createDataFrame([(1, TEXTS[1], "a"), (1, TEXTS[2], "b"), (None, TEXTS[3], "c"), (None, TEXTS[4], "d"),
                                     (2, TEXTS[4], "e")], "doc_id long, text string, row_hash string")
    assert Counter(r.row_hash for r in simhash.one_per_group(same_id).collect()) == Counter("abce")


def test_crowded_fingerprints_are_all_linked(spark):
    base = 0x0123456789ABCDEF
    near = {base} | {base ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)}
    chain = [1 << 62, 1 << 62 | 3, 1 << 62 | 15, 1 << 62 | 63]
    table = spark.createDataFrame([(x,) for x in [*near, *chain, -1]], "fingerprint long")
    roots = {r.node: r.root for r in simhash.components(simhash.close_fingerprints(table)).collect()}
    assert {roots[x] for x in near} == {min(near)} and {roots[x] for x in chain} == {min(chain)} and -1 not in roots


def test_every_chain_has_one_root(spark):
    rng, chains = random.Random(4), [[96, 240, 252, 255, 159]]
    chains += [[1000 * n + k for k in rng.sample(range(1000), 6)] for n in range(1, 60)]
    links = spark.createDataFrame([pair for c in chains for pair in zip(c, c[1:])], "a long, b long")
    got = Counter((r.node, r.root) for r in simhash.components(links).collect())
    assert got == Counter((node, min(c)) for c in chains for node in c)


def test_recurring_lines_stay_in_the_first_document(spark, docs, nothing):
    notice = "Printed on {} by the town office for all readers of the paper"
    rows = [(1, "own words here one\n" + notice.format(1999)), (2, notice.format(2004) + "\nanother line of text\nok"),
            (2, notice.format(2004) + "\nanother line of text\nok"), (3, "ok\n" + notice.format(7)), (None, "ok"), (4, None)]
    got = lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text, r.n_dropped) for r in got) == Counter([
        (1, rows[0][1], 0), (2, "another line of text\nok", 1), (2, "another line of text\nok", 1), (3, "ok", 1),
        (None, "ok", 0), (4, None, 0)])
    assert lines.drop_recurring_lines(docs).count() == len(ODD) and lines.drop_recurring_lines(nothing).count() == 0


def recurring_lines_by_hand(rows, tree):
    """What stays of each document, comparing every line with all others."""
    def form(line):
        parts = words(line)
        masked = ["*" if re.search("[0-9]", w) else w for w in parts]
        return tuple(masked if any(c.isalpha() for w in masked for c in w) else parts)

    first, slots = {}, {}
    for i, text in rows:
        for line in text.split("\n"):
            first[form(line)] = min(i, first.get(form(line), i))
    open_at = lambda f: [(len(f), k, f[:k] + f[k + 1:]) for k in range(tree.leading, len(f)) if len(f) >= tree.min_varying_words]
    for f, i in first.items():
        for slot in open_at(f):
            slots.setdefault(slot, set()).add(i)
    earliest = lambda f: min([first[f]] + [min(slots[s]) for s in open_at(f) if len(slots[s]) >= tree.min_documents])
    return {i: "\n".join(x for x in text.split("\n") if len(form(x)) < tree.min_words or earliest(form(x)) >= i)
            for i, text in rows}


def test_one_word_may_vary_where_many_documents_differ_only_there(spark):
    notice = "Notice: the house of {} Smith is for sale from {} on"
    names = ["Anna", "Bert", "Carla", "Dora"]
    rows = [(i, notice.format(name, i) + f"\nwords of {name} alone") for i, name in enumerate(names, 1)]
    rows += [(5, "Notice:  the house\tof Emil Smith is for sale from 8 on "), (6, notice.format("Anna", 3).replace("sale", "rent")),
             (7, notice.format("Fred", 3).replace("house", "shop"))]
    rng = random.Random(5)
    # Made-up lines over few words, so that many differ in one place, at either end and in the middle.
    rows += [(i, "\n".join(" ".join(rng.choice("abc" if k % 3 else "a") for k in range(rng.choice([3, 5, 6, 7, 9])))
                           for _ in range(4))) for i in range(10, 60)]
    for tree in (lines.TemplateTree(), lines.TemplateTree(leading=3, min_varying_words=5, min_documents=4)):
        got = lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), tree=tree).collect()
        assert {r.doc_id: r.text for r in got} == recurring_lines_by_hand(rows, tree)
    assert recurring_lines_by_hand(rows, lines.TemplateTree())[4] == "words of Dora alone"
    assert [recurring_lines_by_hand(rows, lines.TemplateTree())[i] for i in (5, 6, 7)] == ["", rows[5][1], rows[6][1]]


def test_lines_that_differ_in_a_word_all_stay(spark):
    start = "the old bridge over the river was closed in "
    rows = [(1, start + "spring for repairs\n12 7 2020\n1 | 2 | 3\n4 5 6"), (2, start + "winter after storms\n13 8 2021\n7 | 8 | 9\n4 5 6"),
            (3, start + "spring for repairs")]
    got = lines.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: rows[1][1].removesuffix("\n4 5 6"), 3: ""}


def test_quality_counts_match_brute_force(docs, nothing):
    got = Counter(tuple(r) for r in quality.score_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect())
    want = Counter()
    for doc_id, text, *_ in ODD:
        own, text = words(text), text or ""
        runs = [tuple(own[k:k + 8]) for k in range(len(own) - 7)]
        often = Counter(runs)
        again = len({j for k, r in enumerate(runs) if often[r] > 1 for j in range(k, k + 8)})
        full = [x for x in text.split("\n") if words(x)]
        want[doc_id, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)),
             again, len(own) < 20 or 100 * again > 30 * len(own)] += 1
    assert got == want and quality.score_quality(nothing).count() == 0


def test_quality_tells_prose_from_junk(spark):
    rows = [(1, prose(1, 300)), (2, prose(2, 300).upper().replace(" ", "!! ")),
            (3, " ".join(f"cell{k} |" for k in range(300)))]
    kept = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()
    assert [r.doc_id for r in kept] == [1]


def test_quality_keeps_scripts_without_capitals(spark):
    # Everyday sentences made up for the test, each repeated with other words in between.
    sentences = {
        "ar": "ذهب الولد إلى المدرسة في الصباح، ثم عاد إلى البيت ليقرأ كتابا جديدا مع أخته الصغيرة.",
        "hi": "लड़का सुबह स्कूल गया और फिर अपनी छोटी बहन के साथ नई किताब पढ़ने के लिए घर लौट आया।",
        "he": "הילד הלך לבית הספר בבוקר, ואחר כך חזר הביתה כדי לקרוא ספר חדש עם אחותו הקטנה.",
        "ko": "소년은 아침에 학교에 갔다가 여동생과 함께 새 책을 읽으려고 집으로 돌아왔다.",
        "ja": "少年は朝学校に行き、それから妹と一緒に新しい本を読むために家に帰りました。 "}
    rng = random.Random(4)
    rows = []
    for lang, sentence in sentences.items():
        parts = sentence.split()
        text = " ".join(sentence + " " + " ".join(rng.sample(parts, len(parts))) for _ in range(20))
        rows += [(text, lang), (text, None)]
    rows.append(("#$%& 0x1F |<>| " * 60, "ja"))
    found = quality.score_quality(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert all(r.character_distance < 0.18 and (r.word_distance is None or r.base_failed or r.kept) for r in found[:-1])
    assert found[-1].character_distance > 0.18


def test_quality_keeps_prose_in_other_languages(spark):
    # Made-up texts: words of each language in random order.
    texts = {
        "pl": "w w w i i na z się nie do to że jest rzeka kamień zielona lampa otwarty most woda rano list ogród niesie "
              "małe okno nauczyciel papier zima droga mówi cichy stół rynek zawsze chleb północ dziecko pole",
        "ru": "и и и в в в не на что с он как река камень зелёная лампа открытый мост вода утро письмо сад несёт "
              "маленькое окно учитель бумага зима дорога говорит тихий стол рынок всегда хлеб север ребёнок поле",
        "fi": "ja ja on ei että joki kivi vihreä lamppu avoin silta vesi aamu kirje puutarha kantaa pieni ikkuna opettaja "
              "paperi talvi tie puhuu hiljainen pöytä tori aina leipä pohjoinen lapsi pelto",
        "en": "river stone green lamp open bridge water morning letter garden small window teacher paper winter road quiet "
              "table market bread north child story field ship silver answer music long hill night friend"}
    rng = random.Random(6)
    rows = [(lang, " ".join(rng.choices(text.split(), k=300))) for lang, text in texts.items()]
    scored = quality.score_quality(spark.createDataFrame([*rows, (None, rows[0][1]), (None, rows[3][1])], "lang string, text string"))
    assert [r.kept for r in scored.collect()] == [True, True, True, False, True, False]


def test_mix_meets_targets(spark, docs, nothing):
    rows = [(i, prose(i, 200), f"s{min(i % 7, 3)}") for i in range(120)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source, taken, target, size = {r[0]: r[2] for r in rows}, Counter(), {}, Counter()
    for r in got:
        assert r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) < 600 for s in target)
    free = {s: target[s] / w for s, w in zip(sorted(target), (1, 2, 3, 1)) if target[s] < 3 * size[s] - 1}
    assert max(free.values()) == pytest.approx(min(free.values()))
    odd = mixing.mix(docs).collect()
    assert len(odd) == len(ODD) and all(r.taken <= 3 * r.size for r in odd)
    assert mixing.mix(nothing).count() == 0 and mixing.mixed_rows(nothing).count() == 0


def test_every_stretch_of_the_mix_has_the_target_shares(spark):
    rows = [(i, prose(i, 60), "en", f"s{i % 4}", 1, "", "", "") for i in range(1600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    wanted = {r.source: r.target for r in mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()}
    mixed = [r.source for r in mixing.mixed_rows(docs).select("source").collect()]
    for at in range(0, len(mixed) - 200, 200):
        stretch = Counter(mixed[at:at + 200])
        assert all(abs(stretch[s] / 200 - wanted[s] / sum(wanted.values())) < 0.08 for s in wanted)


def test_small_sources_stay_in_the_mix(spark):
    rows = [(i, prose(i, 400), "big") for i in range(30)] + [(100 + i, prose(i, 5 + i), f"tiny{i:02}") for i in range(20)]
    taken, target = Counter(), {}
    for r in mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        source = "big" if r.doc_id < 100 else r.doc_id
        taken[source] += r.taken
        target[source] = r.target
    assert len(target) == 21 and all(taken[s] == pytest.approx(target[s], abs=1) and taken[s] > 0 for s in target)


def test_length_totals(spark):
    sizes = [0, 3, 3, 5, 5000, 1500, 1500, None]
    own = [s or 0 for s in sizes]
    for r in lengths.length_histogram(spark.createDataFrame([(s,) for s in sizes], "n_tokens long")).collect():
        assert r.n_docs == own.count(r.n_tokens) and r.n_longer == sum(s > r.n_tokens for s in own)
        assert r.kept_tokens == sum(min(s, r.n_tokens) for s in own) and r.total_tokens == sum(own)
        assert r.share_within == pytest.approx(1 - r.n_longer / len(own))


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rows = [(i, prose(100 + i, 150), "en", f"s{i % 2}", 1) for i in range(40)]
    table = spark.createDataFrame([*rows, (90, rows[0][1] + " end", "en", "s0", 1), (91, "| - " * 90, "en", "s1", 1)],
                                  "doc_id long, text string, lang string, source string, n_chars int")
    for name, stage in corpus_pipeline.STAGES[:3]:
        table = stage(spark, table, "")
        path = os.path.join(tmp_path, name)
        table.write.parquet(path)
        table = spark.read.parquet(path)
    assert {r.doc_id for r in table.collect()} >= set(range(40)) and table.where("doc_id = 91").count() == 0
