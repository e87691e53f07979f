"""Find personal data by weak supervision, with DataFrame functions alone.

Fixed patterns give the base spans. A wider pattern proposes more candidates, and four
labelers vote on each: its exact shape, word and number lists, the words before it, and
signs that it is something else. Expectation-maximisation estimates from the votes of
the whole corpus how far each labeler can be trusted. The probabilities that follow
train a logistic classifier, which decides on every candidate.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.llm.spans import digest_columns
from dayloom.sources.catalog import scan_table
from dayloom.sources.workspace import new_work_dir

# The base patterns. Their repeats never give back characters, which changes no match
# but keeps the time linear in the text; a match starts where a run of its characters
# starts or where the last match ended.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(BASE)

#: Further kinds, each with the pattern of its candidates.
WIDER = {
    "account": r"(?<![0-9A-Za-z])[0-9]{12,19}+(?![0-9A-Za-z])",
    "ssn": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    "local_phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,4}\) ?|0[0-9]{1,4}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9A-Za-z])",
    "name": r"(?<!\p{L})(?:Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora)\.? \p{Lu}\p{L}{1,30}(?: \p{Lu}\p{L}{1,30})?",
}
MORE_KINDS = list(WIDER)

#: What the exact form of a kind is; candidates of other form get a vote against.
SHAPES = {
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    "local_phone": r"^(\([2-9][0-9]{1,3}\)|0[1-9])",
    "name": r" \p{Lu}\p{Ll}+( \p{Lu}\p{Ll}+)?$",
}
#: First digits of card issuers.
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
#: Length of an international bank account number (IBAN) in each country that has them.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29,
    "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29,
    "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20,
    "LB": 28, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27,
    "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24,
    "RS": 22, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29, "XK": 20,
}
#: Frequent first names in English, French, German, Italian, Portuguese and Spanish.
FIRST_NAMES = (
    r"\b(Alan|Alessandro|Alexander|Alice|Alicia|Amanda|Amélie|Ana|Andrea|Andreas|Andrew|Angela|Anna|"
    r"Anne|Anthony|Antoine|Antonio|Antónia|Barbara|Beatriz|Benjamin|Bernard|Birgit|Brian|Camille|"
    r"Carla|Carlos|Carmen|Caroline|Catherine|Charles|Charlotte|Chiara|Christian|Christine|Christopher|"
    r"Claire|Claudia|Cristina|Daniel|David|Deborah|Diego|Dieter|Donald|Edward|Elena|Elizabeth|Emily|"
    r"Emma|Eric|Eva|Fernando|Francesca|Francesco|Francisco|François|Frank|George|Gerhard|Giovanni|"
    r"Giulia|Günter|Hans|Heike|Heinrich|Helen|Helga|Henri|Hélène|Isabel|Isabelle|Jacques|James|Jan|"
    r"Jane|Javier|Jean|Jennifer|Jessica|Joan|João|Johann|John|Jonathan|Jorge|José|Joseph|Juan|Julia|"
    r"Julie|Jürgen|Karen|Karin|Karl|Kevin|Klaus|Laura|Linda|Lisa|Louis|Louise|Lucía|Luis|Manuel|"
    r"Marco|Margaret|Maria|Marie|Mario|Mark|Markus|Marta|Martin|Mary|María|Matthew|Michael|Michel|"
    r"Miguel|Monika|Nancy|Nathalie|Nicolas|Olivier|Pablo|Paolo|Patricia|Paul|Pedro|Peter|Petra|"
    r"Philippe|Pierre|Rafael|Raquel|Rebecca|Renate|Richard|Robert|Rosa|Sabine|Samuel|Sandra|Sarah|"
    r"Sofia|Sophie|Stefan|Stephen|Steven|Susan|Susanne|Teresa|Thomas|Ursula|Uwe|Valérie|Victor|"
    r"Werner|William|Wolfgang|Yves)\b")
CUES = (r"(?i)\b(e-?mail|mail|contact|kontakt|contacto|phone|tel|t[eé]l[eé]fono?|telefon|mobile|"
        r"call|fax|card|carte|karte|tarjeta|account|konto|compte|cuenta|iban|ssn|"
        r"social security|name|nom|nombre|signed|customer|patient|address|adresse)\b[^\n]{0,20}$")
COUNTER_CUES = (r"(?i)(\b(order|invoice|isbn|issn|doi|version|serial|sku|part|item|model|build|"
                r"ticket|page|figure|table|id|ref|no|nr|timestamp)\b[ .:#=]{0,3}|[#=/_])$")
BEFORE = 40
LABELERS = ("shape", "listed", "cue", "counter")
YES, NO, NONE = 1, -1, 0
_FOUND = "array<struct<start: int, end: int, value: string>>"


def located(found: Column, gaps: Column) -> Column:
    """Place of each match, from the matches of a pattern and the text between them."""
    both = F.arrays_zip(found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"))

    def add(state: Column, match: Column) -> Column:
        start = state.at + F.char_length(match["gap"])
        end = start + F.char_length(match["value"])
        return F.struct(end.alias("at"), F.concat(state.out, F.array(F.struct(
            start.alias("start"), end.alias("end"), match["value"].alias("value")))).alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("out"))
    return F.aggregate(both, first, add, lambda state: state.out)


def with_matches(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add a column ``_<kind>`` with the places of each pattern's matches."""
    signs = {"email": "@", "phone": "+"}  # without the sign there is no match to look for

    def matches(kind: str, pattern: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        if kind in signs:
            return F.when(F.contains(text, F.lit(signs[kind])), found).otherwise(
                F.array().cast("array<string>"))
        return found

    df = df.withColumns({f"_m_{k}": matches(k, p) for k, p in patterns.items()})
    return df.withColumns({
        f"_{k}": F.when(F.size(f"_m_{k}") > 0, located(
            F.col(f"_m_{k}"), F.split(text, p, -1))).otherwise(F.array().cast(_FOUND))
        for k, p in patterns.items()}).drop(*(f"_m_{k}" for k in patterns))


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a base pattern counts."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(
            "^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])$"))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15)


def is_iban(value: Column) -> Column:
    """Whether an account number has its country's length and the right check digits.

    With the first four characters moved to the end and letters read as 10 to 35, the
    number leaves 1 when divided by 97.
    """
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def add(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code >= ord("A"), rest * 100 + code - (ord("A") - 10)).otherwise(
            rest * 10 + code - ord("0")) % 97

    fits = F.concat(F.substring(plain, 1, 2), F.length(plain).cast("string")).isin(
        [f"{country}{length}" for country, length in IBAN_LENGTHS.items()])
    return fits & (F.aggregate(moved, F.lit(0), add) == 1)


def votes(kind: str, value: Column, before: Column) -> dict[str, Column]:
    """The labelers' votes on a candidate: 1 for, -1 against, 0 for no opinion."""
    def vote(yes: Column | None, no: Column | None = None) -> Column:
        out = F.lit(NONE)
        out = out if no is None else F.when(no, NO).otherwise(out)
        return (out if yes is None else F.when(yes, YES).otherwise(out)).cast("int")

    if kind in SHAPES:
        fits = value.rlike(SHAPES[kind])
    elif kind == "iban":
        fits = is_iban(value)
    elif kind == "account":
        fits = F.call_function("luhn_check", value)
    else:
        fits = F.lit(True)
    lists = {
        "account": value.rlike(ISSUERS), "card": value.rlike(ISSUERS),
        "iban": F.substring(value, 1, 2).isin(list(IBAN_LENGTHS)), "name": value.rlike(FIRST_NAMES),
        "email": value.rlike(r"(?i)\.(com|org|net|edu|gov|de|fr|es|uk|eu|io|info)$"),
    }
    sure_lists = ("iban", "card", "account")  # elsewhere, not being listed says little
    listed = lists.get(kind)
    return {
        "shape": vote(fits, ~fits),
        "listed": vote(listed, ~listed if kind in sure_lists else None),
        "cue": vote(before.rlike(CUES)),
        "counter": vote(None, before.rlike(COUNTER_CUES)),
    }


def candidates(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``: base spans and wider candidates of each text, with their votes.

    A candidate that meets a base span is left out.
    """
    rows = documents.withColumn("_text", F.coalesce(text, F.lit("")))
    rows = with_matches(rows, "_text", BASE | WIDER)

    def described(kind: str, base: bool) -> Column:
        def row(m: Column) -> Column:
            before = F.substring(F.col("_text"), F.greatest(m.start - BEFORE + 1, F.lit(1)),
                                 F.least(m.start, F.lit(BEFORE)))
            return F.struct(
                F.lit(kind).alias("kind"), m.start.alias("start"), m.end.alias("end"),
                F.lit(base).alias("base"),
                *(v.alias(k) for k, v in votes(kind, m.value, before).items()),
                F.least(F.floor((m.end - m.start) / 4), F.lit(9)).cast("int").alias("size"))
        return F.transform(F.col(f"_{kind}"), row)

    def valid(kind: str) -> Column:
        return F.filter(F.col(f"_{kind}"), lambda m: is_valid(kind, m.value))

    rows = rows.withColumns({f"_{k}": valid(k) for k in BASE})
    rows = rows.withColumn("_base", F.concat(*(described(k, True) for k in BASE)))
    rows = rows.withColumn("_wider", F.concat(*(described(k, False) for k in WIDER)))
    free = F.filter("_wider", lambda w: ~F.exists(
        F.col("_base"), lambda b: (b.start < w.end) & (w.start < b.end)))
    return rows.withColumn("found", F.concat("_base", free)).drop(
        "_text", "_base", "_wider", *(f"_{k}" for k in BASE | WIDER))


def reliabilities(patterns: list[tuple], rounds: int = 30) -> dict[tuple, float]:
    """Chance that a candidate is personal data, for each pattern of kind and votes.

    ``patterns`` has rows of kind, one vote per labeler, and how often they occur. Given
    the truth, labelers are taken as independent. The first guess is the majority.
    """
    rows = [(kind, tuple(v), n) for kind, *v, n in patterns]
    chance = {(k, v): (1 + v.count(YES)) / (2 + v.count(YES) + v.count(NO)) for k, v, _ in rows}
    for _ in range(rounds):
        share: dict = defaultdict(lambda: [1.0, 1.0])
        says: dict = defaultdict(lambda: [1.0, 1.0])
        total = [3.0, 3.0]
        for kind, vote, n in rows:
            for truth, p in enumerate((1 - chance[kind, vote], chance[kind, vote])):
                share[kind][truth] += n * p
                total[truth] += n * p
                for labeler, v in enumerate(vote):
                    says[labeler, v][truth] += n * p
        for kind, vote, _ in rows:
            odds = math.log(share[kind][1] / share[kind][0]) + sum(
                math.log(says[i, v][1] / total[1]) - math.log(says[i, v][0] / total[0])
                for i, v in enumerate(vote))
            chance[kind, vote] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


#: Inputs of the classifier: each is whether a field of a span has a value.
INPUTS = [*((labeler, vote) for labeler in LABELERS for vote in (YES, NO)),
          *(("kind", kind) for kind in KINDS + MORE_KINDS), *(("size", n) for n in range(10))]


def fit_classifier(found: DataFrame) -> list[float]:
    """Weights of the classifier, the constant last, from a table with ``found``.

    Only counts per combination of kind, votes and length reach the driver; there are a
    few thousand combinations at most, whatever the size of the corpus.
    """
    spans = found.select(F.explode("found").alias("s")).select("s.*")
    counts = spans.groupBy("kind", *LABELERS, "size").count().collect()
    if not counts:
        return []
    grouped: dict = defaultdict(int)
    for r in counts:
        grouped[(r["kind"], *(r[v] for v in LABELERS))] += r["count"]
    chance = reliabilities([(*key, n) for key, n in sorted(grouped.items())])
    rows = []
    for r in sorted(counts):
        p = chance[r["kind"], tuple(r[v] for v in LABELERS)]
        inputs = Vectors.dense([float(r[field] == value) for field, value in INPUTS])
        rows += [(inputs, 1.0, r["count"] * p), (inputs, 0.0, r["count"] * (1 - p))]
    table = found.sparkSession.createDataFrame(rows, T.StructType([
        T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType()),
        T.StructField("weight", T.DoubleType())])).coalesce(1)
    model = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=50, standardization=False).fit(table)
    return [*model.coefficients.toArray().tolist(), model.intercept]


def find_personal_data(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                       column: str = "personal_data", threshold: float = 0.5) -> DataFrame:
    """The columns ``keep`` and ``column``, the spans of personal data in each text.

    One row per document, repeated ones included. Null and empty texts have no spans.
    Base spans always stay; other candidates need a chance of at least ``threshold``.
    Candidates are written to the shared work folder, so texts are searched once.
    """
    spark = documents.sparkSession
    stored = new_work_dir(spark, "candidates")
    candidates(documents.select(*dict.fromkeys([*keep, text])), text).select(
        *keep, "found").write.parquet(stored)
    found = spark.read.parquet(stored)
    weights = fit_classifier(found)

    def likely(span: Column) -> Column:
        score = F.lit(weights[-1] if weights else 0.0)
        for weight, (field, value) in zip(weights, INPUTS):
            score = score + F.when(span[field] == value, weight).otherwise(0.0)
        return span.base | (score >= math.log(threshold / (1 - threshold)))

    return found.select(*keep, F.transform(F.filter("found", likely), lambda s: F.struct(
        s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.base.alias("base"),
    )).alias(column))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data of each base kind it holds, and all spans."""
    found = find_personal_data(scan_table(spark, folder, "documents"))
    return found.select("doc_id", *digest_columns(F.col("personal_data"), KINDS, MORE_KINDS))
