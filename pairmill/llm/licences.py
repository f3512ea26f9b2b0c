"""Find licences in texts by sentence rules, with built-in column functions only.

A text is cut into sentences, each is put in plain words and mapped to the identifiers of the
known licence sentences it holds. Ordered rules then read the sequence of identifiers:

1. Whole licence texts (``RULES``) need all their sentences, in order.
2. Notices of two sentences (``COMPLETIONS``): one places something under a family of licences
   ("released under the GPL"), a later one tells the version, in words or by its address.
3. Sentences that are enough alone (``SINGLE``): "released under the MIT License".
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every sentence that is of use here matches this; the others are not looked at further.
TELLING = (r"(?i:licen[cs]|permission|redistribut|reserved|domain|creative|altered|\bcc|gpl|apache|mozilla|bsd)"
           r"|\b(?:MIT|ISC)\b|(?i:under\W+(?:the\W+)?(?:mit|isc|expat|zlib|wtfpl)\b)")

#: Sentences of whole licence texts, by identifier. All patterns below are for plain words:
#: lower case, and runs of other characters than letters and digits as one space.
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this .* the rights to use "
                 r"copy modify merge .* subject to the following conditions?",
    "MIT-0": r"permission is hereby granted free of charge to any person obtaining a copy of this .* the rights to use "
             r"copy modify merge .* to do so$",
    "mit-notice": r"the above copyright notice and this permission notice .{0,40}\bshall be included in all copies or "
                  r"substantial portions",
    "bsd-grant": r"redistribution and use .{0,60}with or without modification are permitted provided that the following "
                 r"conditions are met",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice this list of conditions and "
                  r"the following disclaimer",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice this list of conditions and "
                  r"the following disclaimer in the documentation",
    "bsd-names": r"\bnames? of .* may (?:not )?be used to endorse or promote products derived from this software without",
    "ISC": r"permission to use copy modify (?:and |or |and or )?distribute this software .{0,80}is hereby granted provided "
           r"that the above copyright notice and this permission notice appear in all copies",
    "0BSD": r"permission to use copy modify (?:and |or |and or )?distribute this software .{0,80}is hereby granted$",
    "BSL-1.0": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
               r"and accompanying documentation covered by this license",
    "Zlib": r"altered source versions must be plainly marked as such and must not be misrepresented",
    "Unlicense": r"this is free and unencumbered software released into the public domain",
    "Public-Domain": r"\b(?:this|these|the) (?:\S+ ){1,4}?(?:is|are|has been|have been) (?:hereby )?(?:released |placed "
                     r"|dedicated )?(?:in|into|to) the public domain",
}

#: Licences of several sentences in the order they are tried, each with what it needs in
#: this order. A sentence that an earlier rule used is not open to later ones.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
)

#: Sentences that tell which version of a licence is meant, by the licence's full name. They
#: say nothing alone: the text may only quote an address.
VERSION_SENTENCES = {
    "Apache-2.0": r"apache org licenses license 2 0\b", "Apache-1.1": r"apache org licenses license 1 1\b",
    "MPL-2.0": r"mozilla org (?:en us )?mpl 2 0\b", "MPL-1.1": r"mozilla org (?:en us )?mpl 1 1\b",
    "EPL-2.0": r"eclipse org (?:legal|org documents) epl (?:v ?)?2 0\b", "BSL-1.0": r"boost org license 1 0\b",
} | {f"{family}-{v}-only": rf"gnu org licenses (?:old licenses )?{family.lower()} {v.replace('.', ' ')}\b"
     for family, v in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))
} | {f"{family}-{v}-or-later": rf"^(?:either )?version {v.removesuffix('.0').replace('.', ' ')}(?: 0)? of the license or "
                               r"(?:at your option )?any later version\b"
     for family, v in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))}
CC_ADDRESS = r"creativecommons org licenses (by(?: nc)?(?: sa| nd)? [1-4] [05])\b"

#: A family's identifier becomes the full name that the first fitting version sentence after it tells.
COMPLETIONS = ((r" (\S+) (?=.*? version:(\1-[0-9]\S*) )", " $2 "), (r" CC (?=.*? version:(CC-\S+) )", " $1 "))

#: What may stand before the name of a licence.
BEFORE_NAME = (r"(?:^|\b(?:and|or|the|of|either|both|an?|under|gnu|license|terms|with|to|source|permissive|standard|sil|free"
               r"|software) )")


def _licence_names() -> dict[str, str]:
    """Patterns of the names that licences go by. A name without its version stands for the family."""
    names = {"MIT": r"(?:mit|expat|x11 license)\b(?! (?:style|like|0\b))", "MIT-0": "mit (?:0|no attribution)\\b"}

    def versions(family: str, name: str, found: dict[str, str]) -> None:
        names.update(found)
        names[family] = rf"(?!.*{BEFORE_NAME}(?:{'|'.join(found.values())})).*?{BEFORE_NAME}{name}\b"

    def after(name: str, version: str) -> str:
        digits = version.removesuffix(".0").replace(".", " ") + ("(?: 0)?+" if version.endswith(".0") else "")
        return rf"{name}(?: public)?(?: license)?(?: agreement)? ?(?:version |ver |v ?)?{digits}\b(?! [0-9]\b)"

    versions("Apache", "apache(?: software)? license", {
        f"Apache-{v}": after("(?:apache|asl)(?: software)?", v) for v in ("2.0", "1.1")})
    for short, words, numbers in (("GPL", "general public license", ("2.0", "3.0")),
                                  ("LGPL", "(?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
                                  ("AGPL", "affero general public license", ("3.0",))):
        name = f"(?:gnu )?(?:{short.lower()}|{words})"
        later = r"(?: of the (?:[a-z]+ ){0,4}license)? or (?:at your option )?(?:any )?(?:later|newer)\b"
        found = {}
        for v in numbers:
            digits = v.removesuffix(".0").replace(".", " ") + ("(?: 0)?+" if v.endswith(".0") else "")
            number = rf"{digits}\b(?! [0-9]\b)"
            published = r"(?: license)?(?: as published by the free software foundation(?: inc)?)?"
            forms = (rf"{name}{published} ?(?:either )?(?:version |ver |v ?)?{number}", rf"(?:version |v ?){number} of the {name}")
            found[f"{short}-{v}-or-later"] = (rf"(?:(?:{'|'.join(forms)}){later}"
                                              rf"|(?:version |v ?){number} or (?:any )?(?:later|newer) of the {name})")
            found[f"{short}-{v}-only"] = rf"(?:{'|'.join(forms)})(?!{later})"
        versions(short, name, found)
    names["BSD-3-Clause"] = r"(?:bsd (?:3|three) clause|(?:(?:3|three) clause|new|modified|revised) bsd)\b"
    names["BSD-2-Clause"] = r"(?:bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd|freebsd license)\b"
    names["0BSD"] = r"(?:0bsd|bsd zero clause|(?:0|zero) clause bsd)\b"
    names["BSD"] = r"bsd\b(?! (?:[023]|zero|two|three) clause| zero)"
    for family, name, numbers in (
            ("MPL", "(?:mpl|mozilla)", ("2.0", "1.1")), ("EPL", "(?:epl|eclipse)", ("2.0", "1.0")),
            ("CDDL", "(?:cddl|common development and distribution)", ("1.0", "1.1")),
            ("EUPL", "(?:eupl|european union)", ("1.2", "1.1")), ("Artistic", "artistic", ("2.0", "1.0")),
            ("BSL", "(?:bsl|boost(?: software)?)", ("1.0",)), ("OFL", "(?:ofl|open font)", ("1.1",)),
            ("GFDL", "(?:gfdl|(?:gnu )?free documentation)", ("1.3", "1.2", "1.1"))):
        versions(family, f"{name}(?: public)?(?: license)?", {f"{family}-{v}": after(name, v) for v in numbers})
    names |= {"ISC": r"isc\b", "Zlib": r"zlib\b", "Unlicense": r"unlicense\b",
              "WTFPL": r"(?:wtfpl|do what the fuck you want to public license)\b"}
    words = {"BY": "attribution", "NC": "non ?commercial", "SA": "share ?alike", "ND": "no ?deriv[a-z]*(?: works)?"}
    more = "|".join(f"{code.lower()}\\b|{word}" for code, word in words.items())
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        name = "(?:cc|creative commons) " + " ".join(f"(?:{x.lower()}|{words[x]})" for x in kind.split("-"))
        name += f"(?! (?:{more}))"
        versions(f"CC-{kind}", name, {
            f"CC-{kind}-{v}": rf"{name}(?: international| unported| license| version)* ?v?{v.replace('.', ' ')}\b"
            for v in ("4.0", "3.0", "2.5", "2.0", "1.0")})
    names["CC"] = rf"(?!.*(?:attribution|zero|\b0\b)).*?{BEFORE_NAME}creative commons license\b"
    names["CC0-1.0"] = r"(?:cc0|cc zero|creative commons (?:cc0|zero|0))\b"
    return names


NAMES = _licence_names()

#: Words that place something under a licence; the licence is named in the words after them.
PLACED = (r"(?<!\b(?:not|never|if|whether|be|was|were|been|formerly|previously) )"
          r"\b(?:(?:(?:re)?licen[cs](?:ed|es)|released|distributed|available|published|provided|offered|shared|covered"
          r"|redistribute it|use it|can be used|may be used) (?:(?!not\b)\S+ ){0,8}?under|(?:governed|covered) by|(?:is|are) subject to"
          r"|(?:project|software|library|package|program|module|code|repository|work) uses(?= (?:\S+ ){1,8}?license\b)"
          r"|spdx license identifier) ((?:\S+(?: |$)){1,30})")
#: A line of its own that is a licence's title or a field with its name.
TITLE = (r"^(?=.*(?:licen[cs]e|creative commons))(?:(?:project )?licen[cs]e (?:text |type |osi approved |is )*)?(?:the )?(?:gnu |sil )?"
         rf"(?:{'|'.join(x for x in NAMES.values() if not x.startswith('(?!.*'))})"
         r"(?: license| international| public| mit| isc)*(?: [0-9]{1,2})?(?: [a-z]+ [0-9]{4})?(?: https? .*)?$")
RESERVED = r"^(?:(?:portions )?(?:copyright|c) .*)?all rights(?: are)? reserved(?: worldwide)?$"

#: Names of licences that one sentence is enough for, in the order they are returned.
SINGLE = (*dict.fromkeys((*NAMES, *(x for x in SENTENCES if x[0].isupper() or x == "0BSD"))), "All-Rights-Reserved")

#: Where a sentence ends: at its mark before a blank, at a colon before a line break, or
#: at a blank line. A single line break may fall inside a sentence, and so may "v. 2" and "Inc. nor".
SENTENCE_END = r"(?<=[.!?])(?<!\b[vV]\.)\s+(?!nor\b)|(?<=:)\s*\n|\n\s*\n"

#: What source comments put before the words of a line. A line of nothing else becomes blank.
COMMENT_MARK = r"(?m)^[^\p{L}\p{N}\n(©]+(?:(?i:rem|dnl)\b[^\p{L}\p{N}\n(©]*)?|^(?i:rem|dnl|c)(?:[ \t]+|$)"

#: A line that names a copyright holder and does not go on with terms; a sentence ends after it.
COPYRIGHT_LINE = (r"(?m)^((?:(?i:copyright)[ \t:]*(?:\([cC]\)|©|[0-9]{4}|by\b)|Copyright[ \t]+\p{Lu}|\([cC]\)[ \t]*[0-9]{4}|©)"
                  r"(?!.*(?i:licen[cs]e|permission|under\b)).*)$")


def _plain(text: Column) -> Column:
    """Plain words; a plus after a version is spelt out."""
    spelt = F.regexp_replace(F.regexp_replace(F.lower(text), r"(?<=[0-9])\+", " or later"), r"\blicence", "license")
    return F.trim(F.regexp_replace(spelt, r"[^\p{L}\p{N}]+", " "))


def _each(values: Column, found: Callable[[Column], Column]) -> Column:
    """All that ``found`` returns for the values of an array, each value computed once."""
    return F.flatten(F.transform(values, found))


def _matching(text: Column, patterns: dict[str, str], before: str = "") -> Column:
    return F.array_compact(F.array(*[F.when(text.rlike(before + x), F.lit(name)) for name, x in patterns.items()]))


def _named(text: Column) -> Column:
    """Licences named in the words after ``PLACED``, or in a title."""
    whole = {name: x for name, x in NAMES.items() if x.startswith("(?!.*")}
    return F.concat(_matching(text, {name: x for name, x in NAMES.items() if name not in whole}, BEFORE_NAME),
                    _matching(text, whole, "^"))


def _versions(words: Column) -> Column:
    """Identifiers of the versions that a sentence tells, ``version:`` before each."""
    works = F.transform(F.regexp_extract_all(words, F.lit(CC_ADDRESS), 1), lambda x: F.concat(
        F.lit("CC-"), F.regexp_replace(F.upper(F.translate(x, " ", "-")), "-([0-9])$", ".$1")))
    found = F.transform(F.concat(_matching(words, VERSION_SENTENCES), works), lambda x: F.concat(F.lit("version:"), x))
    return F.when(words.rlike(r"\borg\b|^(?:either )?version\b"), found).otherwise(F.array())


def licence_sentences(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order.

    Titles and reserved rights are also looked for line by line, so one after a heading or a
    table row without a full stop is found too. Comment marks before the lines do not count.
    """
    def alone(line: Column) -> Column:
        title = _each(F.filter(F.array(line), lambda x: x.rlike(TITLE)), _named)
        return F.concat(title, F.when(line.rlike(RESERVED), F.array(F.lit("All-Rights-Reserved"))).otherwise(F.array()))

    def identifiers(sentence: Column) -> Column:
        def in_words(words: Column) -> Column:
            return F.concat(_matching(words, SENTENCES), _each(F.regexp_extract_all(words, F.lit(PLACED), 1), _named),
                            _versions(words))

        # The first of the whole sentence and its lines that holds a title.
        whole_or_lines = F.filter(F.array(_each(F.array(_plain(sentence)), alone), _each(
            F.transform(F.split(sentence, "\n"), _plain), alone)), lambda x: F.size(x) > 0)
        return F.concat(_each(F.array(_plain(sentence)), in_words), F.flatten(F.slice(whole_or_lines, 1, 1)))

    bare = F.regexp_replace(F.regexp_replace(text, COMMENT_MARK, ""), COPYRIGHT_LINE, "$1\n\n")
    telling = F.filter(F.split(bare, SENTENCE_END), lambda x: x.rlike(TELLING))
    return F.when(text.rlike(TELLING), _each(telling, identifiers)).otherwise(F.array().cast("array<string>"))


def matched_licences(found: Column, rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> Column:
    """Names of the licences that a sequence of identifiers stands for: whole texts first, then notices.

    Between two sentences of a rule, other sentences may stand.
    """
    rest = F.concat(F.lit(" "), F.array_join(found, "  "), F.lit(" "))
    names = []
    for name, needed in rules:
        pattern = "(.*?)".join(f" {x} " for x in needed)
        names.append(F.when(rest.rlike(pattern), F.lit(name)))
        rest = F.regexp_replace(rest, pattern, "".join(f"${i}" for i in range(1, len(needed))))
    for pattern, full_name in COMPLETIONS:
        rest = F.regexp_replace(rest, pattern, full_name)
    return F.array_union(F.array_compact(F.array(*names)),
                         F.array_intersect(F.array(*map(F.lit, SINGLE)), F.split(rest, " +")))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences of every document.

    Returns ``doc_id``, ``licences`` (array of names; empty if none, or if the text is null
    or empty) and ``sentences`` (the identifiers found, in order). One row per input row,
    whatever repeats; other columns are ignored.
    """
    found = docs.select("doc_id", F.coalesce(licence_sentences(F.col("text")), F.array().cast("array<string>"))
                        .alias("sentences"))
    return found.select("doc_id", F.when(F.size("sentences") > 0, matched_licences(F.col("sentences")))
                        .otherwise(F.array().cast("array<string>")).alias("licences"), "sentences")
