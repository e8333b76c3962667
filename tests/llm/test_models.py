"""Languages, quality and secrets on held-out rows."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from ordertally.llm import language, quality, secret_scan, toxicity
from tests.llm.samples import ODD_TEXTS, documents, prose


def _words(kind: str, seed: int) -> str:
    return prose(seed, 60).translate(str.maketrans("aeiou", "ouiea")) + " schnee" if kind == "b" else prose(seed, 60)


def test_languages_by_compression(spark):
    rows = [(i, _words("ab"[i % 2], i), "ab"[i % 2]) for i in range(400)]
    learnt = language.learn(spark.createDataFrame(rows[:300], "doc_id long, text string, lang string"))
    assert set(learnt) == {"a", "b"}
    told = language.identify(spark.createDataFrame(rows[300:], "doc_id long, text string, lang string"), learnt).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in told) >= 97
    short = spark.createDataFrame([(" ".join(text.split()[:3]), lang) for _, text, lang in rows[300:]], "text string, lang string")
    told = language.identify(short, learnt).filter("NOT rejected").collect()
    assert len(told) >= 90 and sum(r["lang"] == r["lang_pred"] for r in told) >= 0.9 * len(told)
    odd = {r["doc_id"]: r for r in language.identify(documents(spark, ODD_TEXTS), learnt).collect()}
    assert len(odd) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        assert (odd[i]["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= odd[i]["score"] <= 1
    nothing = language.identify(documents(spark, ["abc"]), {}).first()
    assert (nothing["lang_pred"], nothing["rejected"]) == ("und", True)


def test_quality_by_factorisation(spark):
    texts = [prose(i, 80) if i % 2 else " | ".join(prose(i, 80).upper().split()) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(250, None)], "doc_id long, quality int")
    machine = quality.learn(documents(spark, texts), labels)
    scored = quality.score(documents(spark, texts), machine).filter("doc_id >= 200").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in scored)
    odd = quality.score(documents(spark, ODD_TEXTS), machine).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in odd)
    assert quality.score(documents(spark, ["x"]), quality.learn(documents(spark, ["x"]), labels.limit(0))).count() == 1


def test_pair_sum_equals_all_pairs(spark):
    slots, values = quality.features("one two two three")
    machine = quality.fit([quality.features("one two"), quality.features("| | |")] * 5, np.array([1.0, 0.0] * 5))
    pairs = sum(machine.factors[slots[i]] @ machine.factors[slots[j]] * values[i] * values[j]
                for i in range(len(slots)) for j in range(i))
    assert abs(machine.score(slots, values) - (machine.bias + machine.weights[slots] @ values + pairs)) < 1e-9


def test_secrets_are_masked(spark):
    # The tokens are made up for the test.
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    texts = [f'set token = "{secret}" and go', "call 4556737586899855 now", None, "", f"API_KEY: {secret[::-1]}, {secret[::-1]}",
             "see /images/default-page-2024", prose(3, 50)]
    masked = {r["doc_id"]: r for r in secret_scan.mask_secrets(documents(spark, texts)).collect()}
    assert masked[0]["text"] == 'set token = "[secret]" and go'
    assert masked[4]["text"] == "API_KEY: [secret], [secret]"
    assert all(masked[i]["text"] == texts[i] for i in (1, 2, 3, 5, 6))
    assert secret_scan.mask_secrets(documents(spark, ["x"]).limit(0)).count() == 0


def test_passwords_and_later_places_are_masked(spark):
    # The passwords and tokens are made up for the test.
    token = "3da541559918a808c2402bba5012f6c60b27661c"
    cases = {'password = "Tr0ub4dor&3"': 'password = "[secret]"', "login pwd=hunter2024, then go": "login pwd=[secret], then go",
             '{"db_password": "correct horse", "a": 1}': '{"db_password": "[secret]", "a": 1}',
             "PASSWORD: swordfish": "PASSWORD: [secret]", "passwd='cat' of a cat or cats": "passwd='[secret]' of a cat or cats",
             f'commit {token} and then token = "{token}"': 'commit [secret] and then token = "[secret]"',
             "Authorization: Bearer abc.def": "Authorization: Bearer [secret]"}
    plain = [f"commit {token}", "max_tokens = 512", "author: Miller", "password = None", "password: ${DB_PASSWORD}",
             "The secret = patience, she said. Patience is rare, patience wins.", "auth = off", 'password = ""', "password = getpass(user)", "the password is long", "time: 12"]
    rows = secret_scan.mask_secrets(documents(spark, [*cases, *plain])).collect()
    assert [r["text"] for r in sorted(rows, key=lambda r: r["doc_id"])] == [*cases.values(), *plain]
    twice = documents(spark, [f'commit {token}, token = "{token}"'] * 2).withColumn("doc_id", F.lit(1))
    assert [(r["found"], r["secret"]) for r in secret_scan.scan(twice).collect()] == [(token, True)] * 2


def test_secret_scan_stays_in_the_jvm(spark):
    plan = secret_scan.with_features(secret_scan.findings(documents(spark, ["x"]).select("doc_id", "text", F.lit(1))))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString().replace("PythonRDD", "")


def test_toxicity_by_proximal_steps(spark):
    # The insults are made up for the test.
    insults = ["blorpface", "you utter snarg", "grubling"]
    texts = [prose(i, 30) + " " + (insults[i // 2 % 3] if i % 2 else "") + " " + prose(i + 1000, 30) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(500)] + [(550, None)], "doc_id long, toxic int")
    model = toxicity.learn(documents(spark, texts), labels)
    assert 0 < len(model.slots) < 300
    scored = toxicity.score(documents(spark, texts), model).filter("doc_id >= 500").collect()
    assert sum((r["score"] >= 0.7) == (r["doc_id"] % 2 == 1) for r in scored) >= 98
    odd = {r["doc_id"]: r["score"] for r in toxicity.score(documents(spark, ODD_TEXTS), model).collect()}
    assert len(odd) == len(ODD_TEXTS) and all(0 <= score <= 1 for score in odd.values()) and odd[0] == odd[1]
    none = toxicity.learn(documents(spark, ["x"]), labels.limit(0))
    assert toxicity.score(documents(spark, ["x"]), none).count() == 1
    assert toxicity.score(documents(spark, ["x"]).limit(0), none).count() == 0


def test_toxicity_steps_equal_plain_ones():
    rows, labels = [np.array(r, np.int32) for r in ([1, 2], [1, 3], [2, 3], [1, 2, 3], [2], [1])], np.array([1.0, 1, 0, 1, 0, 1])
    model = toxicity.fit(rows * 20, np.tile(labels, 20), epochs=1)
    pull, seen, start = dict.fromkeys([1, 2, 3, "bias"], 0.0), dict.fromkeys([1, 2, 3, "bias"], 0.0), np.log(81 / 41)

    def weight(key):
        penalty = 0 if key == "bias" else toxicity.L1
        over = max(0.0, abs(pull[key]) - penalty)
        return -np.sign(pull[key]) * over / ((toxicity.BETA + seen[key]**0.5) / toxicity.ALPHA + toxicity.L2)

    for i in np.random.default_rng(7).permutation(120):
        keys = [*rows[i % 6].tolist(), "bias"]
        now = {key: weight(key) for key in keys}
        slope = 1 / (1 + np.exp(-start - sum(now.values()))) - labels[i % 6]
        for key in keys:
            pull[key] += slope - ((seen[key] + slope**2)**0.5 - seen[key]**0.5) / toxicity.ALPHA * now[key]
            seen[key] += slope**2
    known = {key: weight(key) for key in (1, 2, 3) if weight(key)}
    assert dict(zip(model.slots.tolist(), model.weights)) == pytest.approx(known)
    assert model.bias == pytest.approx(start + weight("bias"))
