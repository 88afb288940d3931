"""The lexicon finds what it was taught, also in disguise, and leaves the rest.
All texts are made up for the tests."""

import random
import time

from tally.llm import toxicity as tox


def test_learned_lexicon_on_held_out_texts(spark):
    draw = random.Random(10)
    words = ["".join(draw.choices("aeimnorst", k=draw.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = draw.choices(words, k=draw.randint(5, 200))
        toxic = int(i % 4 == 0)
        for _ in range(toxic * (1 + len(text) // 40)):
            text.insert(draw.randrange(len(text)), draw.choice(["blorg", "Fnordling", "fnorden,", "fnordisch"]))
        rows.append((i, " ".join(text), toxic))
    rows += [(1000, None, 0), (1001, "", 1), (1002, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = tox.learn(docs.drop("toxic"), docs.where("doc_id % 5 != 0").drop("text"))
    assert {"biorg", "fnord"} <= set(lexicon.weights)
    scored = docs.where("doc_id % 5 = 0").select("toxic", "text", tox.toxicity(docs.text, lexicon).alias("score")).collect()
    right = [(r.score >= 0.5) == bool(r.toxic) for r in scored]
    assert sum(right) / len(right) > 0.98
    assert all(r.score == 0 for r in scored if not r.text)


def test_learned_exceptions(spark):
    rows = [(i, f"you blorg nr{i}", 1) for i in range(100)] + [(i, f"good b1org soup nr{i}", 0) for i in range(100, 107)]
    rows += [(i, f"good bread nr{i}", 0) for i in range(107, 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = tox.learn(docs.drop("toxic"), docs.drop("text"))
    assert {"biorg soup", "good biorg"} == set(lexicon.exceptions)
    automaton = lexicon.automaton()
    assert tox.density("a blorg soup", automaton) == 0 < tox.density("soup, you blorg", automaton)


def test_folding_exceptions_and_length():
    lexicon = tox.Lexicon({"ciown": 2.0, "idiot": 2.0}, exceptions=["clown fish"])
    automaton = lexicon.automaton()
    of = lambda text: tox.density(text, automaton)
    assert of("you CLOWN") == of("you c1own") == of("you сl0wn") == of("you (clown") > 0
    assert of("1d10ts!") > 0 and of("videoidiot") == 0
    assert of("a clown fish") == 0 and of("a clown fish, clown") > 0
    assert of("clown") > of("clown " + "word " * 50) > 0
    assert of(None) == of("") == 0


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    lexicon = tox.learn(docs, labels)
    assert docs.select(tox.toxicity(docs.text, lexicon)).collect()[0][0] == 0


def plain_density(text, lexicon):
    """Every entry looked up at every place."""
    folded = tox.fold(text)
    at = lambda phrase: [(i, i + len(phrase)) for i in range(len(folded)) if folded.startswith(phrase, i)]
    spared = [span for phrase in lexicon.exceptions for span in at(tox.fold(phrase))]
    hits = [(a, b, w) for entry, w in lexicon.weights.items() for a, b in at(" " + entry)]
    return sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y in spared)) / max(1, len(folded.split()))


def test_density_equals_plain_search():
    lexicon = tox.Lexicon({"ab": 1.0, "ba": 2.0, "bab": 4.0}, exceptions=["ab ba", "b ab", "bab", "a ab ab"])
    automaton, draw = lexicon.automaton(), random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choices("ab ,", k=draw.randint(1, 40)))
        assert tox.density(text, automaton) == plain_density(text, lexicon), text


def test_text_full_of_hits():
    """Hits and exceptions are merged, not compared pair by pair."""
    automaton = tox.Lexicon({"idiot": 2.0}, exceptions=["idiot proof"]).automaton()
    began = time.monotonic()
    assert tox.density("idiot idiot proof " * 100_000, automaton) == 2 / 3
    assert time.monotonic() - began < 5
