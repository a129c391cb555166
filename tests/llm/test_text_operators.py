"""The text operators against brute-force versions, on small rows made up for these tests."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm import components, decontamination, html_text, jobs, language_id, packing, quality_classifier, quality_rules, sharding, simhash, token_counts, url_filter

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that operators also use inside; a caller's table may have them.
CLASHING = ("shard", "row", "fingerprint", "hits", "evidence", "component_id", "host", "found")
WORDS = "the of and river stone walked along quiet morning light over water north house green field open door small bird".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, "en", "site", len(t) if t is not None else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    long = sentence(rng, 30_000)
    return [None, "", " \n ", "one", "Two words", long, long, "ÀÉ ñ 日本 ½", "a\0b <|endoftext|> c", "!!! ###", *[sentence(rng, rng.randrange(5, 400)) for _ in range(40)]]


@pytest.fixture(scope="module")
def odd_documents(spark, odd_texts):
    docs = documents(spark, odd_texts)
    docs = docs.union(docs.where("doc_id = 12")).union(spark.createDataFrame([(None, "no id here", None, None, None)], DOCUMENT))
    return docs.withColumns({c: F.lit("mine") for c in CLASHING})


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark, odd_texts, odd_documents):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = odd_documents.select("text", token_counts.token_count_column(odd_documents, path).alias("n")).collect()
    assert len(got) == len(odd_texts) + 2
    for text, n in got:
        assert n == len(library.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("text", ["aaaaa", "   x", "don't WE'LL", "\x1c\x85y", "x" * 4000, "<|endoftext|><|endoftext|>", "Ա՘ա", "👩‍👩‍👧 ok\r\n\r\n"])
def test_merging_in_step_equals_the_library(text):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    assert token_counts.TokenCounter(definition).count([text]) == [len(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids)]


def test_packed_pieces_give_every_document_back(spark, odd_documents):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(odd_documents, path, end_id=2, length=256).toPandas()
    for doc_id, own in rows.groupby("doc_id"):
        text = odd_documents.where(F.col("doc_id") == doc_id).first().text
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        for start, same in own.groupby("start"):  # a repeated row is packed twice
            for ids in same["ids"]:
                assert np.frombuffer(ids, "<u4").tolist() == want[start : start + 256]
        assert own.drop_duplicates("start").length.sum() == len(want) and set(own.doc_tokens) == {len(want)}
    filled = 0
    for _, pieces in rows.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert pieces.length.sum() <= 256
        filled += 1
    assert rows.length.sum() > 0.97 * filled * 256
    assert packing.pack_documents(odd_documents.limit(0), path, end_id=2).count() == 0


def test_hilbert_neighbours_are_one_step_apart():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def simple_fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0


def test_near_duplicates_are_all_pairs_within_reach(spark):
    rng = random.Random(5)
    texts = [None, "", "same words", "Same  WORDS"]
    for _ in range(12):
        words = sentence(rng, 300).split()
        for _ in range(5):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = rng.choice(WORDS)
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [simple_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == dict(enumerate(prints))
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(group))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_one_row_stays_of_repeated_and_nameless_rows(spark, odd_documents):
    kept = simhash.keep_one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(12) == 1 and ids.count(None) == 1 and ids.count(5) + ids.count(6) == 1
    assert simhash.keep_one_per_group(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("count", [1, 100_000, 10**9, 10**12])
def test_some_block_choice_survives_any_four_flipped_bits(count):
    masks = [m % (1 << 64) for m in simhash.block_masks(4, count)]
    rng = random.Random(count)
    for _ in range(300):
        flipped = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not m & flipped for m in masks)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 130)}


def simple_hits(text, items, window):
    words = decontamination.words_of(text)
    hit, found = set(), set()
    for name, item in items:
        item = decontamination.words_of(item)
        size = min(window, len(item))
        for w in {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) == w:
                    hit |= set(range(i, i + size))
                    found.add(name)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("slice_words", [200_000, 60])
def test_benchmark_hits_equal_a_plain_search(spark, slice_words):
    rng = random.Random(11)
    few = WORDS[:3]  # few words, so that runs repeat
    text = lambda n: " ".join(rng.choice(few) for _ in range(n))
    items = [(str(i), text(rng.choice([2, 4, 5, 6, 20, 40]))) for i in range(8)] + [("null", None), ("none", " . "), ("8", "The-Stone")]
    texts = [None, "", "the stone", *[text(rng.randrange(1, 80)) for _ in range(30)], items[3][1].upper(), "é " + items[4][1]]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.benchmark_hits(documents(spark, texts), benchmark, window=5, slice_words=slice_words).collect()
    for r in got:
        assert (r.hits.n_words, r.hits.n_hit, r.hits["items"]) == simple_hits(r.row.text, items, 5)


def test_contaminated_documents_go_and_others_lose_the_passage(spark, odd_documents):
    item = "what is the highest mountain that nobody has yet climbed in winter without any oxygen"
    rng = random.Random(1)
    clean = sentence(rng, 600)
    docs = documents(spark, [clean, f"{clean}. {item.upper()}! And so on.", f"Well: {item}", None, ""])
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    kept = {r.doc_id: r for r in decontamination.decontaminate(docs, benchmark).collect()}
    assert kept[0].text == clean and kept[1].text == f"{clean}. ! And so on." and kept[1].n_chars == len(kept[1].text)
    assert set(kept) == {0, 1, 3, 4}
    same = decontamination.decontaminate(odd_documents, benchmark.limit(0))
    assert same.columns == odd_documents.columns and same.count() == odd_documents.count()


def test_languages_are_told_apart_and_letters_are_needed(spark):
    rng = random.Random(2)
    own = {"xx": ["ka", "ki", "ro", "ta"], "yy": ["ung", "sch", "ein", "ach"], "zz": ["ção", "lé", "nha", "os"]}
    invented = lambda lang, n: " ".join("".join(rng.choices(own[lang], k=3)) for _ in range(n))
    rows = [(i, invented(lang, 30), lang) for i, lang in enumerate(list(own) * 40)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(invented(lang, 10), lang) for lang in list(own) * 20] + [(t, "und") for t in (None, "", " 12 ½ !!", "\n")] + [(invented("yy", 40_000), "yy")]
    got = spark.createDataFrame(new, "text string, lang string").select("lang", language_id.language_column("text", model).alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred for r in got) >= len(new) - 1
    assert all(0 <= r.p.score <= 1 and (r.lang == "und") == (r.p.lang_pred == "und") for r in got)


def test_a_language_of_few_texts_copied_often_is_learnt(spark):
    rng = random.Random(5)
    texts = [f"{sentence(rng, 12)} {i}" for i in range(3)]
    rows = [(text, "aa") for text in texts for _ in range(400)] + [("żółć gęślą jaźń", "bb")]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), documents_per_language=3)
    assert model.languages == ["aa", "bb"]


def test_language_gradients_agree_with_finite_differences():
    model = language_id.ByteTagger(["a", "b"], hidden=3)
    rows, lengths, _ = language_id._pieces(["abc", "b", "cab"])
    rows, labels = rows[:, :3], np.array([0, 1, 1])
    layers = [*model.forwards.weights, *model.backwards.weights, model.out, model.bias]
    loss = lambda: -np.log(model._labels(model._states(rows, lengths)[0])[:, np.arange(3), labels])[np.arange(3)[:, None] < lengths].mean()
    for weights, gradient in zip(layers, model._gradients(rows, lengths, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weights[at] += 0.01
        above = loss()
        weights[at] -= 0.02
        assert gradient[at] == pytest.approx((above - loss()) / 0.02, rel=0.05, abs=1e-3)
        weights[at] += 0.01


def test_nothing_to_learn_a_language_from(spark, odd_documents):
    assert language_id.train(odd_documents.select("text", F.lit(None).cast("string").alias("lang"))) is None
    assert language_id.keep_identified(odd_documents, None).count() == odd_documents.count()


def test_shards_are_level_and_move_little(spark, odd_documents):
    rng = random.Random(4)
    rows = [(i, rng.randrange(1, 1000)) for i in range(5000)]
    docs = spark.createDataFrame(rows, "id long, size long")
    eight = sharding.assign_shards(docs, "id", "size", 8).toPandas()
    loads = eight.groupby("shard")["size"].sum()
    assert len(loads) == 8 and loads.max() - loads.min() <= 0.002 * loads.mean() + 1000
    for _, own in eight.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    nine = sharding.assign_shards(docs, "id", "size", 9).toPandas()
    moved = eight.merge(nine, on="id").eval("shard_x != shard_y").mean()
    assert moved < 0.35
    assert sharding.shard_documents(odd_documents).count() == odd_documents.count()
    assert sharding.shard_documents(odd_documents.limit(0)).count() == 0


def simple_measures(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    lines = [l for l in (text or "").split("\n") if re.search(r"[^ \t-\r]", l)]
    repeated = {p + k for at in windows.values() if len(at) > 1 for p in at for k in range(3)}
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counts(spark, odd_texts, odd_documents):
    more = ["a b c a b c", "x x x x", "x x x", "a\n\na\n a\na", " lead # $ and hard   space\r\n|"]
    docs = odd_documents.select("doc_id", "text", "source").union(documents(spark, more).select("doc_id", "text", "source"))
    judged = quality_rules.judge_documents(docs, docs["source"])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    want = Counter(simple_measures(r.text) for r in docs.collect())
    assert Counter(tuple(r[n] for n in names) for r in judged.collect()) == want


def test_lines_shared_across_a_host_go(spark):
    rng = random.Random(6)
    boiler = "Call 0800 " + sentence(rng, 60)
    rows = [(i, f"{boiler.replace('0800', str(i))}\n{sentence(rng, 20)}", "a") for i in range(30)]
    rows += [(100 + i, f"{boiler}\n{sentence(rng, 20)}", f"b{i}") for i in range(5)]
    copied = sentence(rng, 90)
    rows += [(200 + i, copied, "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs, docs["source"]).collect()}
    assert not any(kept[i] for i in range(30)) and all(kept[i] for i in kept if i >= 100)
    clean = {r.row.doc_id: r.clean_text for r in quality_rules.without_common_lines(docs, docs["source"]).collect()}
    assert clean == {i: t.split("\n")[1] if i < 30 else t for i, t, _ in rows}


def test_passages_spread_over_hosts_stay_in_one_text(spark):
    rng = random.Random(7)
    passage = sentence(rng, 80)
    rows = [(i, f"{passage}\n{sentence(rng, 20)}", f"h{i}") for i in range(4)] + [(9, sentence(rng, 80), "h1")]
    rows.append((10, rows[0][1], "h5"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = {r.doc_id: (r.left_words, r.kept) for r in quality_rules.judge_documents(docs, docs["source"], passage_words=50).collect()}
    assert judged == {0: (100, True), 1: (20, False), 2: (20, False), 3: (20, False), 9: (80, True), 10: (100, True)}
    clean = {r.row.doc_id: r.clean_text for r in quality_rules.without_common_lines(docs, docs["source"], passage_words=50).collect()}
    assert clean == {i: text.split("\n")[1] if i in (1, 2, 3) else text for i, text, _ in rows}


def test_the_limit_of_common_lines_grows_with_the_host(spark):
    rng = random.Random(7)
    rows = [(i, ("see also\n" if i % 25 == 0 else "") + sentence(rng, 60), "large" if i < 750 else "small") for i in range(1000)]
    rows += [(1000 + i, f"see also\n{sentence(rng, 60)}", "small") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    lost = {r.doc_id for r in quality_rules.judge_documents(docs, docs["source"]).where("left_words < n_words").collect()}
    assert lost == {i for i, text, host in rows if host == "small" and text.startswith("see")}


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize(
    "body, text",
    [
        ("<nav>menu</nav><article><h1>Head</h1><p>One &amp; two<br>three<p><b>fo</b>ur</article><footer>end</footer>", "Head One & two three four"),
        ("<div class='ad'>buy</div><article><p>Text <a href=x>link</a> on.</p><div class='comments'><p>me too</p></div></article>", "Text link on."),
        ("<script>var t='</p>';</script><div><p>only text here</p></div><form><p>name</p></form>", "only text here"),
        ("<aside><p>side</p></aside><main><ul><li>a<li>b</ul><!-- no --><table><tr><td>c<td>d</table></main>", "a b c d"),
        ("", ""),
    ],
)
def test_text_of_a_page_without_what_surrounds_it(body, text):
    scores = html_text.container_scores(page(body))
    assert html_text.main_text(page(body), max(scores, key=scores.get, default=None)) == text


@pytest.mark.parametrize(
    "body, text",
    [
        ("<article><h1>Title</h1><div class=body><p>One long text.</p><p>Two.</p></div></article>", "Title One long text. Two."),
        ("<div id=page><section class=a><p>First part.</p></section><section class=b><p>Second.</p></section></div><p>end</p>", "First part. Second."),
    ],
)
def test_nested_parts_of_an_article_stay_together(body, text):
    scores = html_text.container_scores(page(body))
    for path in (max(scores, key=scores.get), next(p for p in scores if p.endswith((".body", ".a")))):
        assert html_text.main_text(page(body), path) == text


def test_names_made_from_headings_leave_nothing_out():
    kept = "<h2 id=related-work>Related work</h2><p>Old.</p><section id=social-effects><p>New.</p></section><h2 id=comments>Comments</h2><div class=search-theory><p>More.</p></div>"
    gone = "<div class='related-posts'><p>a</p></div><div id=share-buttons><p>b</p></div><div class='cookie-notice'><p>c</p></div>"
    assert html_text.main_text(page(f"<article>{kept}{gone}</article>"), None) == "Related work Old. New. Comments More."


def test_hosts_agree_on_a_path(spark):
    article = lambda i: page(f"<div class='post-{i}'><p>{'story ' * 40}{i}</p></div><div class='box'><p>short</p></div>")
    odd = page(f"<div class='post-9'><p>brief</p></div><div class='box'><p>{'offer ' * 60}</p></div>")
    rows = [(i, f"http://A.example/{i}", article(i)) for i in range(5)] + [(5, "http://a.example/5", odd), (6, None, None), (7, "x", ""), (8, "http://b.example", "bare text")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{'story ' * 40}{i}" for i in range(5)} | {5: "brief", 6: "", 7: "", 8: "bare text"}


def test_rules_come_before_models(spark):
    good = [f"https://www.site{i}.org/news/{i}" for i in range(60)]
    bad = [f"http://m.casino{i}.net/win?q={i}" for i in range(60)]
    new = ["http://fresh.net/news/7", "http://super-casino.net/win", "http://EXAMPLE.org/es/1", "http://x.com/fr/2", None, "", "no scheme", good[0]]
    urls = good + bad + new
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.row.page_id: r for r in url_filter.filter_urls(pages, jobs.URL_RULES, ["casino"]).collect()}
    at = {u: got[120 + i] for i, u in enumerate(new)}
    assert len(got) == len(urls)
    assert [at[u].verdict for u in new] == ["allow", "block", "block", "allow", "block", "block", at["no scheme"].verdict, "allow"]
    assert (at["http://EXAMPLE.org/es/1"].rule, at["http://x.com/fr/2"].rule, at["http://fresh.net/news/7"].rule) == ("example.org/es/", "com/fr/", None)
    assert (at["http://EXAMPLE.org/es/1"].host, at["http://EXAMPLE.org/es/1"].path) == ("example.org", "/es/1")
    assert (at[None].host, at[None].path) == ("", "")
    assert url_filter.filter_urls(pages.limit(0), jobs.URL_RULES, []).count() == 0


def test_links_join_all_close_fingerprints_without_all_pairs(spark):
    rng = random.Random(5)
    flip = lambda f, n: f ^ sum(1 << bit for bit in rng.sample(range(63), n))
    base = rng.getrandbits(63)
    group = {base} | {flip(base, rng.randint(1, 2)) for _ in range(400)}
    chain = [rng.getrandbits(63)]
    for _ in range(60):
        chain.append(flip(chain[-1], rng.randint(3, 5)))
    values = sorted(group | set(chain) | {rng.getrandbits(63) for _ in range(100)})
    pairs = {(a, b) for a, b in itertools.combinations(values, 2) if (a ^ b).bit_count() <= 4}
    root = {v: v for v in values}
    for _ in values:
        moved = [(max(root[a], root[b]), min(root[a], root[b])) for a, b in pairs if root[a] != root[b]]
        if not moved:
            break
        lower = dict(sorted(moved, reverse=True))
        root = {v: lower.get(r, r) for v, r in root.items()}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4)
    found = {tuple(r) for r in links.collect()}
    assert found <= pairs and len(found) < len(pairs) / 5
    got = {r.key: r.root for r in components.connected_components(links).collect()}
    assert {v: got.get(v, v) for v in values} == root


def test_url_models_judge_hosts_they_never_saw(spark):
    towns = ["river", "harbour", "meadow", "garden", "bridge", "castle", "forest", "valley", "island", "market"]
    good = [f"https://www.{a}{b}.{end}/en/{i}" for i, (a, b) in enumerate(itertools.product(towns, towns)) for end in ("net", "com")]
    bad = [f"https://{a}-jackpot{i}.{end}/en/{i}" for i, a in enumerate(towns * 2) for end in ("net", "com")]
    pages = spark.createDataFrame(list(enumerate(good + bad)), "page_id long, url string")
    got = {r.row.url: r.verdict for r in url_filter.filter_urls(pages, [url_filter.Rule("com/en/4", "block")], ["jackpot"]).collect()}
    closed = {u for u in good + bad if ".com/en/4" in u}
    assert {got[u] for u in closed} == {"block"}
    unruled = [u for u in good if u not in closed]
    assert sum(got[u] == "allow" for u in unruled) >= 0.97 * len(unruled)
    assert {got[u] for u in bad} == {"block"}


def test_url_ratio_equals_a_plain_model(spark):
    rows = [("abab", True), ("abba", True), ("bbbb", False), ("ab", None)]
    grams = defaultdict(lambda: [0, 0])
    for url, good in rows:
        for i in range(len(url)):
            text = ("\x02" * 3 + url)[i : i + 4]
            for size in range(1, 5):
                grams[text[-size:]][0] += good is True
                grams[text[-size:]][1] += good is False

    def share(gram, which):
        less = share(gram[1:], which) if len(gram) > 1 else 1 / 256
        after = [n[which] for g, n in grams.items() if len(g) == len(gram) and g[:-1] == gram[:-1] and n[which]]
        return (grams[gram][which] + len(after) * less) / (sum(after) + len(after)) if after else less

    got = dict(url_filter.likelihood_ratios(spark.createDataFrame(rows, "url string, good boolean")).collect())
    for url, _ in rows:
        own = [("\x02" * 3 + url)[i : i + 4] for i in range(len(url))]
        assert got[url] == pytest.approx(np.mean([np.log(share(g, 0) / share(g, 1)) for g in own]))


def test_quality_follows_text_and_site(spark, odd_documents):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        good = rng.random() < (0.9 if i % 3 else 0.2)
        text = sentence(rng, 40) + ("" if good else " %%% cheap ###")
        rows.append((i, text, "en", "clean.example" if i % 3 else "junk.example", len(text)))
        if i < 400:
            labels.append((i, good))
    rows += [(900, "unclear", None, "clean.example", 7), (901, "unclear", None, "junk.example", 7), (902, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    scored = quality_classifier.score_documents(docs, spark.createDataFrame(labels, "doc_id long, good boolean"), docs["source"], docs["lang"], ["doc_id"])
    got = {r.row.doc_id: r for r in scored.collect()}
    assert len(got) == len(rows)
    right = sum(got[i].accepted == ("%%%" not in rows[i][1]) for i in range(400, 600))
    assert right >= 196
    assert got[900].site_prior > got[901].site_prior and got[900].quality > got[901].quality
    none = quality_classifier.score_documents(odd_documents, spark.createDataFrame([], "doc_id long, good boolean"), F.col("source"), F.col("lang"), odd_documents.columns)
    assert none.where("accepted").select("row.*").columns == odd_documents.columns and none.count() == odd_documents.count()


def test_unseen_toxic_words_are_known_by_their_beginning(spark):
    # All words, and the toxic ones among them, are made up for the test.
    rng = random.Random(9)
    ending = lambda: "".join(rng.choices("aeioulmnrst", k=5))
    rows = []
    for i in range(600):
        words = sentence(rng, 40).split() + [("grobsch" if i % 6 == 0 else rng.choice(["wald", "feld", "haus"])) + ending() for _ in range(3)]
        rows.append((i, " ".join(rng.sample(words, len(words))), "de", "site.example", 300))
    docs = spark.createDataFrame(rows, DOCUMENT)
    labels = spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    scored = quality_classifier.score_documents(docs, quality_classifier.usable(labels), docs["source"], docs["lang"], ["doc_id"])
    got = {r.row.doc_id: r.accepted for r in scored.collect()}
    assert [i for i in range(400, 600) if got[i] != (i % 6 != 0)] == []


def test_item_digest_is_that_of_sorted_ids(spark, small):
    row = jobs.benchmark_overlap(spark, small).where("n_items = 0").first()
    assert row.items_sha256 == hashlib.sha256(b"").hexdigest()


def test_shard_sizes_and_checksums(spark, small):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = jobs.shard_plan(spark, small).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}


def test_signs_that_are_no_letters_have_no_language(spark):
    assert language_id.letter_runs("½ " * 51) == [] and language_id.letter_runs("½ a") == ["½", "a"]
    docs = spark.createDataFrame([(i, f"{'the river' if i % 2 else 'la rivière'} {i}", "en" if i % 2 else "fr") for i in range(60)], "doc_id int, text string, lang string")
    wrong = docs.withColumn("lang", F.lit(None).cast("string")).union(spark.createDataFrame([(99, "½ " * 60, "en")], docs.schema))
    kept = language_id.keep_identified(wrong, language_id.train(docs)).collect()
    # The language found replaces what the column said.
    assert {r.doc_id: r.lang for r in kept} == {i: "en" if i % 2 else "fr" for i in range(60)}


def test_a_document_is_left_out_of_its_own_prior(spark):
    sites = [("a", "a/x", 2.0), ("a", "a/x", -1.0), ("a", "a/y", 0.5), ("b", "b/z", 3.0), (None, None, -2.0)]
    docs = spark.createDataFrame(sites, "host string, path string, evidence double")
    priors = {(r.path, r.evidence): r.prior for r in quality_classifier.with_site_priors(docs, 0.5).collect()}
    assert len(priors) == len(sites)
    # Alone on its host, a document has nothing but the global share to lean on.
    assert priors["b/z", 3.0] == pytest.approx(0.5) and priors[None, -2.0] == pytest.approx(0.5)
    assert priors["a/x", 2.0] < 0.5 < priors["a/x", -1.0]
