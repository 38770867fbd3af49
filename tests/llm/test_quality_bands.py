"""The compression bands part natural texts from repetitive and noisy ones of several lengths. All texts are made up."""

import random

from panelcast.llm import quality

COMMON = "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which one you were her all she there would their we him been has when who will more no if out so said what up its about into than them can only other new some could time these two may then do first any my now such like our over man me even most made after also did many before must through back years where much your way well down should because each just those people how too little state good very make world still own see men work long get here between both life being under never day same another know while last might us great old year off come since against go came right used take three".split()
NOUNS = "river window garden letter market doctor station winter engine village captain kitchen journey soldier picture teacher forest harbour dinner company question evening century history shoulder mountain language morning brother machine".split()


def test_bands_reject_noise_and_templates_only(spark):
    pick = random.Random(12)
    rare = ["".join(pick.choice(["ba", "re", "mi", "ston", "ler", "ka", "ti", "vo", "sen", "dra"]) for _ in range(pick.randint(2, 4))) for _ in range(3000)]

    def prose(n):
        words = [pick.choice(pick.choices([COMMON, NOUNS, rare], [6, 2, 3])[0]) for _ in range(n)]
        return " ".join(w + pick.choice(["", "", "", "", "", "", ",", "."]) for w in words)

    def noise(n):
        return " ".join("".join(pick.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=8)) for _ in range(n))

    def template(n):
        return " ".join(f"Item {pick.randrange(10_000)} costs {pick.randrange(100)} now" for _ in range(n // 5))

    kinds = {"good": prose, "noise": noise, "template": template}
    rows = [(i, f"{kind} {length}", kinds[kind](length)) for i, (kind, length) in enumerate((k, n) for k in kinds for n in (70, 150, 400, 1500, 9000) for _ in range(40))]
    report = quality.quality_report(spark.createDataFrame(rows, "doc_id long, kind string, text string")).collect()
    kept = {r.doc_id for r in report if r.kept}
    # Texts that the plainer rules reject say nothing about the bands.
    judged = {r.doc_id for r in report if not r.base_failed}
    good = {i for i, kind, _ in rows if kind.startswith("good")}
    bad = judged - good
    assert good <= judged and len(bad) > 250
    assert len(kept & good) > 0.99 * len(good)
    assert len(kept & bad) < 0.1 * len(bad)
