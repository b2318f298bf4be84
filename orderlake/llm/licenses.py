"""License and copyright notices found by ordered signature rules.

Each rule is a regular expression over a text's lower-cased words, a keyword
that must occur before the expression is tried, and a priority. Of
overlapping detections, one that lies inside another of the same or a higher
priority is dropped. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words, before lower-casing.
_BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

#: (phrase, keyword, label) of phrases that are always reported, whatever else is found around them.
BASE_PHRASES = (("cc by", "cc", "cc-by"), ("general public license", "general", "gpl"), ("all rights reserved", "reserved", "reserved"))

#: label: (keywords, expression for the license's name as words). The name may stand joined to its version, so each joined form is a keyword too.
LICENSES = {
    "0bsd": ("0bsd", "0bsd|bsd zero clause"),
    "aal": ("attribution", "attribution assurance"),
    "afl": ("academic", "academic free(?: license)?(?: v?[123](?: [012])?)?"),
    "agpl": ("affero", "(?:gnu )?affero general public"),
    "agpl-id": ("agpl agplv3 agpl3", "agpl(?: ?v?3(?: 0)?)?"),
    "apache-1.1": ("apache", "apache (?:software )?(?:license )?(?:version )?1 1"),
    "apache-2.0": ("apache", "apache (?:software )?(?:license )?(?:version )?v?2(?: 0)?"),
    "apache": ("apache", "apache(?: software)?"),
    "apsl": ("apple", "apple public source"),
    "artistic": ("artistic", "artistic(?: license)?(?: [12] 0)?"),
    "beerware": ("beerware", "beerware"),
    "bsd-2-clause": ("bsd freebsd", "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)"),
    "bsd-3-clause": ("bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)"),
    "bsd-4-clause": ("bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"),
    "bsd": ("bsd", "bsd"),
    "bsl-1.0": ("boost", "boost software(?: license)?(?: 1 0)?"),
    "busl": ("business", "business source"),
    "bzip2": ("bzip2", "bzip2"),
    "cc0": ("cc0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    "cc-by-nc-nd": ("cc", "cc by nc nd(?: [1234] [05])?"),
    "cc-by-nc-sa": ("cc", "cc by nc sa(?: [1234] [05])?"),
    "cc-by-nc": ("cc", "cc by nc(?: [1234] [05])?"),
    "cc-by-nd": ("cc", "cc by nd(?: [1234] [05])?"),
    "cc-by-sa": ("cc", "cc by sa(?: [1234] [05])?"),
    "cc-by": ("cc", "cc by(?: [1234] [05])?"),
    "cc-by-nc-nd-name": ("creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    "cc-by-nc-sa-name": ("creative", "creative commons attribution non ?commercial share ?alike"),
    "cc-by-nc-name": ("creative", "creative commons attribution non ?commercial"),
    "cc-by-nd-name": ("creative", "creative commons attribution no ?deriv(?:ative)?s?(?: works)?"),
    "cc-by-sa-name": ("creative", "creative commons attribution share ?alike"),
    "cc-by-name": ("creative", "creative commons attribution"),
    "creative-commons": ("creative", "creative commons"),
    "cddl": ("cddl", "cddl(?: 1 [01])?"),
    "cddl-name": ("distribution", "common development and distribution"),
    "cecill": ("cecill", "cecill(?: [bc])?"),
    "cpal": ("attribution", "common public attribution"),
    "cpl": ("common", "common public"),
    "ecl": ("educational", "educational community"),
    "efl": ("eiffel", "eiffel forum"),
    "epl": ("eclipse", "eclipse public(?: license)?(?: v?[12](?: 0)?)?"),
    "eupl": ("eupl", "eupl(?: 1 [012])?"),
    "eupl-name": ("european", "european union public"),
    "fdl": ("documentation", "(?:gnu )?free documentation"),
    "gpl-2.0": ("gpl gplv2 gpl2", "(?:gnu )?gpl ?v?2(?: 0)?(?: or later| only)?"),
    "gpl-3.0": ("gpl gplv3 gpl3", "(?:gnu )?gpl ?v?3(?: 0)?(?: or later| only)?"),
    "gpl-id": ("gpl", "(?:gnu )?gpl"),
    "gpl": ("general", "(?:gnu )?general public"),
    "hpnd": ("historical", "historical permission notice"),
    "icu": ("icu", "icu"),
    "ijg": ("jpeg", "independent jpeg group"),
    "isc": ("isc", "isc"),
    "lgpl": ("lesser", "(?:gnu )?lesser general public"),
    "lgpl-id": ("lgpl lgplv2 lgplv3 lgpl2 lgpl3", "(?:gnu )?lgpl ?(?:v?[23](?: [01])?)?"),
    "lgpl-library": ("library", "(?:gnu )?library general public"),
    "libpng": ("libpng", "libpng"),
    "lppl": ("latex", "latex project public"),
    "mit": ("mit", "mit"),
    "mit-x11": ("x11", "(?:mit )?x11"),
    "mpl-1.1": ("mozilla", "mozilla public(?: license)?(?: version)? 1 [01]"),
    "mpl-2.0": ("mozilla", "mozilla public(?: license)?(?: version)? 2 0"),
    "mpl-2.0-id": ("mpl mplv2 mpl2", "mpl ?v?2(?: 0)?"),
    "mpl": ("mozilla", "mozilla public"),
    "ms-pl": ("microsoft", "microsoft (?:public|reciprocal)"),
    "ncsa": ("illinois", "university of illinois ncsa(?: open source)?"),
    "odbl": ("database", "open (?:data commons open )?database"),
    "ofl": ("font", "(?:sil )?open font"),
    "openssl": ("openssl", "openssl"),
    "osl": ("open", "open software(?: license)?(?: [123] [01])?"),
    "php": ("php", "php"),
    "postgresql": ("postgresql", "postgresql"),
    "psf": ("python", "python(?: software foundation)?"),
    "qpl": ("public", "q public"),
    "ruby": ("ruby", "ruby"),
    "sleepycat": ("sleepycat", "sleepycat"),
    "sspl": ("server", "server side public"),
    "unlicense": ("unlicense", "unlicense"),
    "vim": ("vim", "vim"),
    "w3c": ("w3c", "w3c(?: software)?"),
    "wtfpl": ("wtfpl", "wtfpl"),
    "zlib": ("zlib", "zlib(?: libpng)?"),
    "zpl": ("zope", "zope public"),
}

#: (priority, score, text before the license's name, text after it). A grant names a license and says that it applies.
FORMS = (
    (3, 1.0, "(?:licen[sc]ed|released|distributed|available|published|provided|covered)(?: [^ ]+)? (?:under|by)(?: the)?(?: terms of)?(?: the)?(?: an?)? ", "(?: licen[sc]e)?"),
    (3, 1.0, "spdx license identifier ", ""),
    (2, 0.8, "", " licen[sc]e"),
)

#: (label, keyword, expression, priority, score) of notices that name no license.
NOTICES = (
    ("copyright", "copyright", "copyright(?: c)?(?: by)? (?:19|20)[0-9]{2}", 1, 0.6),
    ("copyright", "copyrighted", "copyrighted (?:material|work|content)", 1, 0.6),
    ("public-domain", "domain", "(?:released|dedicated|placed)(?: [^ ]+)? (?:in|to|into) the public domain", 3, 1.0),
    ("public-domain", "domain", "public domain", 1, 0.4),
    ("proprietary", "proprietary", "proprietary and confidential|confidential and proprietary", 3, 0.9),
    ("reserved", "reserved", "(?:all|some|no) rights(?: are)? reserved", 2, 0.7),
    ("no-reuse", "reproduced", "(?:may|must) not be (?:reproduced|copied|distributed|redistributed)", 2, 0.7),
    ("no-reuse", "permission", "without (?:the )?(?:prior |express )?(?:written )?permission", 1, 0.5),
    ("mit", "merge", "to use copy modify merge publish distribute sublicense", 3, 1.0),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice", 3, 1.0),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license", 3, 1.0),
    ("no-warranty", "warranties", "without warranties or conditions of any kind", 1, 0.5),
    ("no-warranty", "warranty", "without (?:any )?warranty", 1, 0.5),
)

_LEVELS = (1, 2, 3)


def signature_rules() -> list[tuple[str, str, str, int, float, bool]]:
    """All rules as (label, keyword, expression, priority, score, base phrase)."""
    rules = [(label, keyword, phrase, 0, 0.5, True) for phrase, keyword, label in BASE_PHRASES]
    for label, (keywords, name) in LICENSES.items():
        shown = label.removesuffix("-name").removesuffix("-id").removesuffix("-library")
        rules += [(shown, keyword, f"{before}(?:{name}){after}", priority, score, False) for keyword in keywords.split() for priority, score, before, after in FORMS]
    return rules + [(*notice, False) for notice in NOTICES]


def _words_in(piece: Column) -> Column:
    return F.length(piece) - F.length(F.replace(piece, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """Array of (first, last) word numbers of an expression's matches, ``last`` one past the end."""
    matches = F.transform(F.regexp_extract_all(words, pattern, F.lit(0)), _words_in)
    gaps = F.transform(F.split(words, pattern, -1), _words_in)
    step = F.named_struct(F.lit("at"), F.lit(0), F.lit("found"), F.expr("cast(array() as array<struct<first:int,last:int>>)"))
    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"))

    def add(done: Column, pair: Column) -> Column:
        first = done["at"] + pair["gap"]
        last = first + pair["match"]
        return F.named_struct(F.lit("at"), last, F.lit("found"), F.concat(done["found"], F.array(F.named_struct(F.lit("first"), first, F.lit("last"), last))))

    return F.aggregate(pairs, step, add, lambda done: done["found"])


def _kept(spans: Column) -> Column:
    """Labels and best score of the spans that lie in no other span of their own or a higher priority.

    ``spans`` come by first word, longer and then higher ones first, so a span
    is covered if an earlier one of such a priority reaches its end.
    """
    start = F.named_struct(*[x for p in _LEVELS for x in (F.lit(f"end{p}"), F.lit(0))], F.lit("labels"), F.expr("cast(array() as array<string>)"), F.lit("score"), F.lit(0.0))

    def add(done: Column, span: Column) -> Column:
        last = -span["minus_last"]
        priority = -span["minus_priority"]
        covered = F.greatest(*[F.when(priority <= p, done[f"end{p}"]).otherwise(0) for p in _LEVELS]) >= last
        ends = [x for p in _LEVELS for x in (F.lit(f"end{p}"), F.when(priority == p, F.greatest(done[f"end{p}"], last)).otherwise(done[f"end{p}"]))]
        labels = F.when(covered, done["labels"]).otherwise(F.array_union(done["labels"], F.array(span["label"])))
        return F.named_struct(*ends, F.lit("labels"), labels, F.lit("score"), F.when(covered, done["score"]).otherwise(F.greatest(done["score"], span["score"])))

    return F.aggregate(spans, start, add)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Notices in each whole text: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts every place of a base phrase; ``first_word`` and
    ``last_word`` are the smallest and largest word number where one starts,
    else null. ``labels`` holds the base labels and those of the rules that
    were kept. ``score`` is the best score of them, 0 without any. Null and
    empty texts have no words. Repeated rows are scanned each.
    """
    rules = signature_rules()
    keywords = "|".join(sorted({keyword for _, keyword, *_ in rules}))
    table = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(f" {keyword} ").alias("keyword"), F.lit(f" (?:{pattern})(?= )").alias("pattern"), F.lit(p).alias("priority"), F.lit(s).alias("score"), F.lit(base).alias("base")) for label, keyword, pattern, p, s, base in rules])
    raw = F.coalesce(F.col(text), F.lit(""))
    lowered = F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(lowered, f"[{_BETWEEN}]+", " ")), F.lit(" "))
    named = F.rlike(raw, F.lit(f"(?i)(?<![^{_BETWEEN}])(?:{keywords})(?![^{_BETWEEN}])"))
    read = docs.select("doc_id", F.regexp_count(raw, F.lit(_WORD)).cast("long").alias("n_words"), F.when(named, spaced).otherwise("").alias("_words"))
    tried = F.filter(table, lambda r: F.contains(F.col("_words"), r["keyword"]))
    found = F.transform(tried, lambda r: F.struct(r["label"].alias("label"), r["priority"].alias("priority"), r["score"].alias("score"), r["base"].alias("base"), _places(F.col("_words"), r["pattern"]).alias("places")))
    matched = read.select("doc_id", "n_words", F.filter(found, lambda r: F.size(r["places"]) > 0).alias("_found"))
    base = F.filter("_found", lambda r: r["base"])
    starts = F.flatten(F.transform(base, lambda r: r["places"]["first"]))
    spans = F.flatten(F.transform(F.filter("_found", lambda r: ~r["base"]), lambda r: F.transform(r["places"], lambda at: F.struct(at["first"].alias("first"), (-at["last"]).alias("minus_last"), (-r["priority"]).alias("minus_priority"), r["label"].alias("label"), r["score"].alias("score")))))
    judged = matched.select("doc_id", "n_words", starts.alias("_starts"), F.array_sort(F.array_distinct(base["label"])).alias("_base"), _kept(F.array_sort(spans)).alias("_kept"))
    return judged.select(
        "doc_id",
        "n_words",
        F.size("_starts").cast("long").alias("n_base"),
        F.array_min("_starts").cast("long").alias("first_word"),
        F.array_max("_starts").cast("long").alias("last_word"),
        F.array_join("_base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("_base", "_kept.labels")), ",").alias("labels"),
        F.greatest(F.col("_kept.score"), F.when(F.size("_base") > 0, 0.5).otherwise(0.0)).alias("score"),
    )


def run_license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """License and copyright notices of every document."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
