"""Text operators against brute-force versions, on small tables with odd rows made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trainyard.llm import curve_shards, decontamination, languages, line_duplicates, near_duplicates, queries, toxicity, url_filter, vector_search


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = [f"w{k}" for k in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(6)]
    out = [None, "", "  \n ", "one two", "One two", "one  two\n", "x " * 5000]
    for text in base:
        for _ in range(12):
            words = text.split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(60)] = rng.choice(vocabulary)
            out.append(" ".join(words))
    return out + out[8:12]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(100 - i, t, "a", "b") for i, t in enumerate(texts)],
                                 "doc_id long, text string, node string, component string").repartition(4)


def components(sets, linked):
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and label[a] != label[b] and linked(sets[a], sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return label


@pytest.mark.parametrize("block", [400_000, 300])
def test_near_duplicates(docs, texts, block):
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[100 - i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    expected = components(sets, lambda a, b: 100 * len(a & b) >= 75 * len(a | b) > 0)
    found = near_duplicates.near_duplicate_groups(docs, block_shingles=block).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_benchmark_hits(spark, docs, texts):
    items = [(1, " ".join(texts[10].split()[20:45])), (2, "one two"), (3, None), (4, "..."), (None, "w1"), (2, "one two")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.benchmark_hits(docs, bench).collect()}
    assert len(rows) == len(texts)
    windows = {}
    for item, text in items:
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    for i, text in enumerate(texts):
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        hit, found = set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= {str(x) for x in ids if x is not None}
        row = rows[100 - i]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(found))


def test_repeated_lines(spark):
    line = "the quick brown fox jumps over the lazy dog"
    rows = [(1, line + "\nshort"), (2, "short\n" + line), (3, line.replace("quick", "quack") + "\nsomething else that is long enough"),
            (4, line.replace("quick brown", "slow")), (5, None), (6, ""), (None, line), (7, line + "\n" + line)]
    found = line_duplicates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {
        1: line + "\nshort", 2: "", 3: "something else that is long enough",
        4: line.replace("quick brown", "slow"), 5: None, 6: "", None: line, 7: ""}


def test_short_lines_repeat_only_exactly(spark):
    rows = [(1, "Menu\n\n  \nHome"), (2, "Menu\n\n  \nhome\nMenu"), (3, "Menus\n\nHome"), (4, "é\nMenu\n")]
    found = line_duplicates.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: "Menu\n\n  \nHome", 2: "\n  \nhome", 3: "Menus\n", 4: "é\n"}


def test_curve_visits_neighbours(spark):
    cells = spark.range(4096).select(*((F.col("id") / 16 ** k).cast("int").alias(f"x{k}") % 16 for k in range(3))).toDF("a", "b", "c")
    rows = np.array(cells.select(curve_shards.curve_index([F.col("a"), F.col("b"), F.col("c")], 4), "a", "b", "c").collect())
    rows = rows[np.argsort(rows[:, 0])]
    assert rows[:, 0].tolist() == list(range(4096))
    assert (np.abs(np.diff(rows[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even(spark):
    rows = spark.createDataFrame([(i, None if i % 3 else "x", 5) for i in range(101)], "id long, kind string, size long")
    found = curve_shards.shard_along_curve(rows, 7, ["kind", "size", "id"], "id").toPandas()
    counts = found.groupby("shard")["slot"].agg(["size", "max"])
    assert counts["size"].isin([14, 15]).all() and (counts["max"] == counts["size"] - 1).all()
    assert curve_shards.shard_along_curve(rows.limit(0), 7, ["kind"], "id").count() == 0


def test_shard_files_hold_whole_documents(spark, data_dir, tmp_path):
    found = queries.curve_ordered_shards(spark, f"{data_dir}/sf0.001")
    files = found.inputFiles()
    assert {int(re.search(r"/shard=(\d+)/", f)[1]) for f in files} == set(range(queries.N_SHARDS))
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    stored = spark.read.parquet(files[0].split("/shard=")[0])
    assert stored.count() == docs.count() and stored.select(docs.columns).exceptAll(docs).isEmpty()
    assert found.select("doc_id", "text_crc32").exceptAll(docs.selectExpr("doc_id", "crc32(cast(coalesce(text, '') as binary))")).isEmpty()

    rows = spark.createDataFrame([(i, "x" * i) for i in range(101)], "id long, kind string")
    sharded = curve_shards.shard_along_curve(rows, 3, ["id"], "id")
    back = curve_shards.write_shards(sharded, str(tmp_path / "shards"), file_rows=10)
    assert sorted(back.collect()) == sorted(sharded.collect())
    slots = back.groupBy("shard", F.regexp_extract(F.input_file_name(), r"slots=(\d+)", 1).cast("int").alias("part")).agg(F.min("slot"), F.max("slot")).collect()
    assert len(slots) == 12 and all(part * 10 <= low <= high < part * 10 + 10 for _, part, low, high in slots)
    assert curve_shards.write_shards(sharded.limit(0), str(tmp_path / "none")).count() == 0


def test_threshold_search_is_exact():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-5, 6, (300, 6))
    vectors[50:60] = vectors[0]
    queries = np.concatenate([vectors[:20], np.zeros((1, 6), int)])
    own = np.append(np.arange(20), -1)
    rows, scores = vector_search.threshold_search(queries, own, vectors, 15)
    for q, (found, score) in enumerate(zip(rows, scores, strict=True)):
        full = vectors @ queries[q]
        order = [i for i in np.lexsort((np.arange(300), -full)) if i != own[q]][:15]
        assert found.tolist() == order and score.tolist() == full[order].tolist()


def test_urls(spark):
    urls = ["HTTP://Example.NET/en/1?x#y", "http://a.example.net/de", "x", None, "http://b.org/fr/?q", "http://other.com", "http://net/"]
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/"), url_filter.Rule("allow", "org", "/fr/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [(rows[i]["host"], rows[i]["path"], rows[i]["rule"]) for i in range(7)] == [
        ("example.net", "/en/1", "example.net/en/"), ("a.example.net", "/de", "net/"), ("", "", None), ("", "", None),
        ("b.org", "/fr/", "org/fr/"), ("other.com", "", None), ("net", "/", "net/")]
    assert {r["verdict"] for r in rows.values()} <= {"allow", "block"}
    assert rows[0]["verdict"] == "allow" and rows[6]["verdict"] == "block"


def test_url_models_count_every_run_apart(spark):
    # Random hosts, made up for the test: far more distinct runs than a small table could tell apart.
    rng = random.Random(5)
    urls = ["http://" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=60)) + rng.choice([".org/", ".net/", ".com/"]) for _ in range(6000)]
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "net", "/")]
    found = {r["page_id"]: r["difference"] for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert len(found) == len(urls)
    seen = {}
    for ending in ("org/", "net/"):
        seen[ending] = Counter(("^" + u)[max(0, i - k):i + 1] for u in urls if u.endswith(ending) for i in range(len(u) + 1) for k in range(min(i, 4) + 1))
    for page in range(0, 6000, 300):
        url, total = "^" + urls[page], {}
        for ending, n in seen.items():
            everything = sum(c for run, c in n.items() if len(run) == 1)
            total[ending] = 0.0
            for i in range(1, len(url)):
                chance = 1 / 256
                for k in range(min(i, 4) + 1):
                    chance = (n[url[i - k:i + 1]] + 2 * chance) / ((n[url[i - k:i]] if k else everything) + 2)
                total[ending] += math.log(chance)
        assert found[page] == pytest.approx((total["org/"] - total["net/"]) / (len(url) - 1), abs=1e-9)


def test_languages_and_toxicity_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 ...", "en"), (-3, "", "fr")], "doc_id long, text string, lang string")
    found = languages.identify_languages(docs.select("doc_id", "text", "lang").unionByName(odd), F.col("doc_id") % 2 == 0).toPandas().set_index("doc_id")
    assert (found.loc[[-1, -2, -3], "lang_pred"] == "und").all()
    truth = docs.where("doc_id % 2 = 1").select("doc_id", "lang").toPandas().set_index("doc_id")["lang"]
    assert (found.loc[truth.index, "lang_pred"] == truth).mean() > 0.95

    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text").unionByName(odd.drop("lang")), docs.join(labels.where("doc_id % 2 = 0"), "doc_id"))
    both = scored.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert ((both["score"] >= 0.5) == (both["toxic"] == 1)).mean() > 0.9
    assert scored.where("doc_id < 0 and score < 0.5").count() == 3


def test_every_language_can_be_found(spark):
    # 230 languages made up for the test, each with words of its own.
    rng = random.Random(9)
    rows = []
    for k in range(230):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(12)]
        rows += [(k * 8 + i, " ".join(rng.choices(words, k=60)), f"l{k}") for i in range(8)]
    found = languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 4 != 0)
    predicted = {r["doc_id"]: r["lang_pred"] for r in found.collect()}
    assert len(set(predicted.values())) == 230
    assert sum(predicted[i] == lang for i, _, lang in rows if i % 4 == 0) > 0.95 * 460


def test_clause_machine_tells_contexts():
    machine = toxicity.clause_machine()

    def harm(kinds):
        state, out = 0, {}
        for kind in kinds:
            if machine.weight[state][kind]:
                out[int(machine.context[state][kind])] = machine.weight[state][kind]
            state = machine.following[state][kind]
        return out

    insult, threat, target = toxicity.INSULT, toxicity.THREAT, toxicity.TARGET
    assert harm([insult]) == {0: 1} and harm([target, insult]) == {toxicity.AIMED: 1}
    assert harm([toxicity.NEGATION, insult]) == {toxicity.DENIED: 1}
    assert harm([toxicity.REPORT, target, insult]) == {toxicity.REPORTED | toxicity.AIMED: 1}
    assert harm([threat]) == {} and harm([threat, target]) == {0: toxicity.LISTED}
    assert toxicity.worth(np.array([2.0, 3.0, 5.0])).tolist() == [1, 2, 3, 6, 5, 10, 15, 30]


def test_context_is_learned_where_it_decides(spark):
    # Made up for the test: the same insults in every text; only a negation or a reporting verb tells the labels.
    rng = random.Random(4)
    insults = toxicity.WORDS[toxicity.INSULT].split()[:12]
    filler = [f"word{k}" for k in range(40)]
    rows = []
    for i in range(1200):
        word, toxic = rng.choice(insults), i % 2
        said = f"this is a {word}" if toxic else rng.choice([f"this is not a {word}", f"somebody wrote this is a {word}"])
        rows.append((i, " ".join(rng.choices(filler, k=8)) + ". " + said + ". " + " ".join(rng.choices(filler, k=8)), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 > 0")).toPandas()
    # Insult weights alone cannot do better than one half here.
    assert ((scored["score"] >= 0.5) == (scored["toxic"] == 1)).mean() > 0.95
    labels = docs.select("doc_id", "toxic")
    kept = toxicity.drop_toxic(docs.select("doc_id", "text", F.lit("own").alias("score")), labels)
    assert kept.columns == ["doc_id", "text", "score"] and kept.where("score = 'own' and doc_id % 2 = 0").count() > 560


def test_toxicity_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "you are an idiot, a moron and scum"), (2, None), (3, ""), (4, "a fine day")], "doc_id long, text string")
    none = spark.createDataFrame([], "text string, toxic int")
    found = {r["doc_id"]: r["score"] >= 0.5 for r in toxicity.score_toxicity(docs, none).collect()}
    assert found == {1: True, 2: False, 3: False, 4: False}
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0
