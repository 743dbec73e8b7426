"""Amount parsing and label normalisation on hand-written cases."""

from pyspark.sql import functions as F

from budgetlens.functions.text import normalize_label, parse_amount, squish_whitespace


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_parse_amount_accepts_plain_decimals(spark):
    got = _apply(spark, ["1 234,5", "1'000", "-7", "1,234", "34.0", " 1 234 ", "1 234,5"],
                 parse_amount)
    assert got == [1234.5, 1000.0, -7.0, 1.234, 34.0, 1234.0, 1234.5]


def test_parse_amount_rejects_everything_else(spark):
    bad = [None, "", "   ", "—", "-", "nan", "n.d.", "1.234,56", "+5", "1e3", "(12)", ".5",
           "NaN", "1d", "١٢"]
    assert _apply(spark, bad, parse_amount) == [None] * len(bad)


def test_normalize_label_cases(spark):
    got = _apply(spark, ["  Santé   publique... ", "a–b", "l’État", None, "Ministère du  Plan....",
                         "ÉNERGIE — Mines", "ﬁnances", "Défense . ."], normalize_label)
    assert got == ["SANTE PUBLIQUE", "A-B", "L’ETAT", "", "MINISTERE DU PLAN",
                   "ENERGIE - MINES", "FINANCES", "DEFENSE ."]


def test_normalize_folds_accents_and_spaces(spark):
    labels = ["Ministère de l'Agriculture, de la Pêche", "  cour des comptes ", "Sénat....", "ÀÁÂÃÄÅ çñ"]
    assert _apply(spark, labels, normalize_label) == [
        "MINISTERE DE L'AGRICULTURE, DE LA PECHE", "COUR DES COMPTES", "SENAT", "AAAAAA CN"]


def test_normalize_decomposes_all_of_unicode(spark):
    assert _apply(spark, ["Ⅳ. Йод", "Άλφα", None, ""], normalize_label) == ["IV. ИОД", "ΑΛΦΑ", "", ""]


def test_amount_ends_where_the_text_ends(spark):
    assert _apply(spark, ["12\n'", "12'", "1'234,5"], parse_amount) == [None, 12.0, 1234.5]


def test_squish_keeps_case_and_accents(spark):
    assert _apply(spark, ["  Santé \n  Publique "], squish_whitespace) == ["Santé Publique"]
