"""Recognising licences in documents by their sentences.

A text is cut into sentences, which may run over several lines. Each known
licence phrase in them becomes its identifier, and ordered rules read licences
off the sequence of identifiers.
A rule uses up the identifiers it matched, so that a later, more general rule
can't report them again. Everything is one pass of SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.sources.tables import read_table

#: What may stand between the name of a licence and its version: anything but
#: the name of another licence.
GAP = (r"(?:(?!\b(?:gnu (?:affero|lesser|library|general)|(?:apache|mit|bsd) licen[sc]e|mozilla public|"
       r"creative commons)\b).){0,500}?")
GPL = r"gnu general public licen[sc]e"

#: (identifier, pattern over the normalised sentence). Of those that match at
#: the same place, the first counts.
SENTENCES = (
    ("agpl3", rf"gnu affero general public licen[sc]e{GAP}\b(?:version|v) ?3|\bagpl-?3"),
    ("lgpl", r"gnu (?:lesser|library) general public licen[sc]e|\blgpl"),
    ("gpl2-later", rf"{GPL}{GAP}\b(?:version|v) ?2{GAP}\bany later version"),
    ("gpl3-later", rf"{GPL}{GAP}\b(?:version|v) ?3{GAP}\bany later version"),
    ("gpl2", rf"{GPL}{GAP}\b(?:version|v) ?2|\bgpl-?2"),
    ("gpl3", rf"{GPL}{GAP}\b(?:version|v) ?3|\bgpl-?3"),
    ("gpl", GPL),
    ("version2-later", rf"^either version 2{GAP}\bany later version"),
    ("version3-later", rf"^either version 3{GAP}\bany later version"),
    ("version2", r"^either version 2"),
    ("version3", r"^either version 3"),
    ("later-version", r"^or at your option any later version"),
    ("apache2", rf"apache licen[sc]e{GAP}\b2(?:\.0)?\b|\bapache-2\.0"),
    ("mit", r"\bmit licen[sc]e"),
    ("mit-grant", r"\bpermission is hereby granted free of charge to any person obtaining a copy"),
    ("isc-grant", r"\bpermission to use copy modify and/?or distribute this software for any purpose"),
    ("notice-kept", r"\bthe above copyright notice and this permission notice shall be included"),
    ("bsd-grant", r"\bredistribution and use in source and binary forms with or without modification"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-endorse", r"neither the name of .{1,500}? may be used to endorse or promote"),
    ("bsd", r"\bbsd licen[sc]e"),
    ("mpl2", rf"mozilla public licen[sc]e{GAP}\b2(?:\.0)?\b|\bmpl-?2"),
    ("cc0", r"\bcc0\b|creative commons zero"),
    ("cc-by-nc-nd", r"\bcc[ -]by-nc-nd\b|(?:creative commons )?attribution-noncommercial-noderiv"),
    ("cc-by-nc-sa", r"\bcc[ -]by-nc-sa\b|(?:creative commons )?attribution-noncommercial-sharealike"),
    ("cc-by-nc", r"\bcc[ -]by-nc\b|(?:creative commons )?attribution-noncommercial"),
    ("cc-by-nd", r"\bcc[ -]by-nd\b|(?:creative commons )?attribution-noderiv"),
    ("cc-by-sa", r"\bcc[ -]by-sa\b|(?:creative commons )?attribution-sharealike"),
    ("cc-by", r"\bcc[ -]by\b|creative commons attribution"),
    ("public-domain", r"\b(?:released|placed|dedicated) (?:in|into|to) the public domain\b"),
    ("no-warranty", r"\bthe software is provided as is without warranty"),
    ("reserved", r"\ball rights reserved\b"),
)

#: (licence, pattern over the identifiers, each between blanks), most specific
#: first.
LICENCE_RULES = (
    ("AGPL-3.0", r" agpl3 "),
    ("LGPL", r" lgpl "),
    # further mentions of the GPL mean the version already named
    ("GPL-2.0-or-later", r" (gpl2-later|gpl2 later-version|gpl version2-later) (gpl )*"),
    ("GPL-3.0-or-later", r" (gpl3-later|gpl3 later-version|gpl version3-later) (gpl )*"),
    ("GPL-2.0", r" (gpl2|gpl version2) (gpl )*"),
    ("GPL-3.0", r" (gpl3|gpl version3) (gpl )*"),
    ("GPL", r" gpl (later-version )?"),
    ("Apache-2.0", r" apache2 "),
    ("MIT", r" (mit )?mit-grant (notice-kept )?(no-warranty )?| mit "),
    ("ISC", r" isc-grant (no-warranty )?"),
    ("BSD-3-Clause", r" (bsd )?(reserved )?(bsd-grant )?bsd-source bsd-binary bsd-endorse "),
    ("BSD-2-Clause", r" (bsd )?(reserved )?(bsd-grant )?bsd-source bsd-binary "),
    ("BSD", r" bsd | bsd-grant "),
    ("MPL-2.0", r" mpl2 "),
    ("CC0-1.0", r" cc0 "),
    ("CC-BY-NC-ND", r" cc-by-nc-nd "),
    ("CC-BY-NC-SA", r" cc-by-nc-sa "),
    ("CC-BY-NC", r" cc-by-nc "),
    ("CC-BY-ND", r" cc-by-nd "),
    ("CC-BY-SA", r" cc-by-sa "),
    ("CC-BY", r" cc-by "),
    ("public domain", r" public-domain "),
    ("all rights reserved", r" reserved "),
)

#: Between two words: blanks, or a line end with comment signs around it.
BETWEEN = r"[\s*/#;%!>-]+"
#: A text or sentence without any of these words can't name a licence.
SIGNAL_WORDS = (r"(?i)licen[sc]e|permission|redistribution|copyright|rights_reserved|warranty|"
                r"public_domain|creative_commons|\bcc_by|\bcc0|later_version|\b[al]?gpl|\bmpl|"
                r"apache-2|endorse").replace("_", BETWEEN)

#: Punctuation, unless it is a comment sign or that of "v. 2", or a line that is
#: blank but for comment signs. Other line ends are blanks.
SENTENCE_END = r"(?<=[^\s!][.!?])(?<!\b[vV]\.)\s+|\n[\s*/#;%!>-]*\n"


def _identifier(phrase: Column) -> Column:
    found = F.when(F.lit(False), F.lit(""))
    for name, pattern in SENTENCES:
        found = found.when(phrase.rlike(pattern), F.lit(name))
    return found


def _identifiers(sentence: Column) -> Column:
    """Of all licence phrases in a normalised sentence, in order."""
    any_phrase = "|".join(pattern for _, pattern in SENTENCES)
    return F.transform(F.regexp_extract_all(sentence, F.lit(any_phrase), F.lit(0)), _identifier)


def _normalised(sentence: Column) -> Column:
    """Lower case, without punctuation and comment signs."""
    plain = F.regexp_replace(F.lower(sentence), r"[^\w\s./-]+", "")
    return F.trim(F.regexp_replace(plain, r"(?:^|\s)[\s/-]*", " "))


def recognise_licences(docs: DataFrame) -> DataFrame:
    """Licences that each document names.

    Takes ``doc_id`` and ``text``. Sentences may be wrapped, also in comments of
    source code. Returns one row per input row: ``sentences``, the identifiers
    of its licence phrases in order, and
    ``licences``, what the rules read off them in rule order. Both are empty
    for a null text and for one without licence sentences."""
    marked = F.filter(F.split("text", SENTENCE_END), lambda s: s.rlike(SIGNAL_WORDS))
    known = F.flatten(F.transform(marked, lambda s: _identifiers(_normalised(s))))
    none = F.array().cast("array<string>")
    sentences = F.when(F.col("text").rlike(SIGNAL_WORDS), known).otherwise(none)
    found = docs.select("doc_id", sentences.alias("sentences"))

    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(pattern).alias("pattern"))
                      for name, pattern in LICENCE_RULES])
    sequence = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    start = F.struct(sequence.alias("left"), none.alias("licences"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.regexp_like(state["left"], rule["pattern"])
        return F.struct(
            F.when(hit, F.regexp_replace(state["left"], rule["pattern"], F.lit(" - ")))
            .otherwise(state["left"]).alias("left"),
            F.when(hit, F.concat(state["licences"], F.array(rule["name"])))
            .otherwise(state["licences"]).alias("licences"))

    licences = F.when(F.size("sentences") > 0, F.aggregate(rules, start, apply)["licences"])
    return found.withColumn("licences", F.coalesce(licences, none))


def licence_scan(spark: SparkSession, base: str) -> DataFrame:
    """The licences named in every document, so that text under terms that
    forbid training can be left out."""
    return recognise_licences(read_table(spark, base, "documents"))
