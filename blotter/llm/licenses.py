"""Find license notices in texts with ordered signature rules.

A rule has keywords and a regular expression. All that the expression matches
holds one of the keywords as a word, so it is tried only on texts with one of
them. It sees the words in lower case with one space between them. Rules are ordered: of two detections of which one lies within the
other, the longer stays, and of equal ones that of the earlier rule.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.batches import bound_batches
from blotter.llm.words import ALPHANUMERIC, find_words, slices, word_hash

#: Phrases that are always reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: One rule a line: label, keywords, expression. Versions read as words: "2.0" is "2 0".
RULES = r"""
agpl-1.0 | affero | affero general public licen[cs]e,? (version |v)1( 0)?
agpl-3.0-or-later | affero | affero general public licen[cs]e .{0,60}(version |v)3( 0)? .{0,40}any later version
agpl-3.0 | affero | (gnu )?affero general public licen[cs]e( as published by the free software foundation)?( either)? (version |v)3( 0)?
agpl-3.0 | agpl agpl3 agplv3 agplversion | (gnu )?agpl ?(version |v)?3( 0)?( only)?
agpl | affero | (gnu )?affero general public licen[cs]e
agpl | agpl | (gnu )?agpl( licen[cs]ed?)?
lgpl-2.0 | lesser library | (gnu )?(lesser|library) general public licen[cs]e (version |v)2( 0)?\b(?! 1)
lgpl-2.1-or-later | lesser | lesser general public licen[cs]e .{0,80}(version |v)2 1 .{0,40}any later version
lgpl-2.1 | lesser | (gnu )?lesser general public licen[cs]e .{0,60}(version |v)2 1
lgpl-3.0-or-later | lesser | lesser general public licen[cs]e .{0,80}(version |v)3( 0)? .{0,40}any later version
lgpl-3.0 | lesser | (gnu )?lesser general public licen[cs]e .{0,60}(version |v)3( 0)?
lgpl-2.1 | lgpl lgpl2 lgplv2 lgplversion | (gnu )?lgpl ?(version |v)?2 1
lgpl-3.0 | lgpl lgpl3 lgplv3 lgplversion | (gnu )?lgpl ?(version |v)?3( 0)?
lgpl | lesser | (gnu )?lesser general public licen[cs]e
lgpl | library | gnu library general public licen[cs]e
lgpl | lgpl | (gnu )?lgpl( licen[cs]ed?)?
gpl-1.0 | gnu | gnu general public licen[cs]e (version |v)1( 0)?
gpl-2.0-or-later | general | general public licen[cs]e .{0,80}(version |v)2( 0)? .{0,40}any later version
gpl-2.0 | general | (gnu )?general public licen[cs]e( as published by the free software foundation)?( either)? (version |v)2( 0)?
gpl-3.0-or-later | general | general public licen[cs]e .{0,80}(version |v)3( 0)? .{0,40}any later version
gpl-3.0 | general | (gnu )?general public licen[cs]e( as published by the free software foundation)?( either)? (version |v)3( 0)?
gpl-2.0 | gplv2 | (gnu )?gplv2( only)?
gpl-3.0 | gplv3 | (gnu )?gplv3( only)?
gpl-2.0 | gpl | (gnu )?gpl (version |v)?2( 0)?( only)?
gpl-3.0 | gpl | (gnu )?gpl (version |v)?3( 0)?( only)?
gpl-classpath | exception | (gnu )?(general public licen[cs]e|gpl) .{0,20}with .{0,10}classpath exception
gpl | gnu | gnu general public licen[cs]e
gpl | gpl | (released|licen[cs]ed|available|distributed) under (the )?(gnu )?gpl
gfdl-1.1 | documentation | gnu free documentation licen[cs]e (version |v)1 1
gfdl-1.2 | documentation | gnu free documentation licen[cs]e (version |v)1 2
gfdl-1.3 | documentation | gnu free documentation licen[cs]e (version |v)1 3
gfdl | documentation | (gnu )?free documentation licen[cs]e
gfdl | gfdl | gfdl( licen[cs]e)?
apache-1.0 | apache | apache (software )?licen[cs]e (version |v)?1 0
apache-1.1 | apache | apache (software )?licen[cs]e (version |v)?1 1
apache-2.0 | apache | (licen[cs]ed under (the )?)?apache (software )?licen[cs]e (version |v)?2( 0)?
apache-2.0 | apache | apache 2 0 licen[cs]ed?
apache-2.0 | apache | www apache org licen[cs]es licen[cs]e 2 0
apache | apache | apache (software )?licen[cs]e
mit-0 | mit | mit no attribution( licen[cs]e)?
mit | mit | (licen[cs]ed under (the )?)?mit licen[cs]e
mit | mit | (released|licen[cs]ed|available|distributed) under (the )?mit
mit | charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit-x11 | x11 | (mit )?x11 licen[cs]e
mit-expat | expat | expat licen[cs]e
isc | isc | isc licen[cs]e
isc | purpose | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
0bsd | 0bsd | 0bsd( licen[cs]e)?
0bsd | zero | (zero clause|bsd zero clause) bsd licen[cs]e
bsd-1-clause | bsd | (bsd 1 clause|1 clause bsd) licen[cs]e
bsd-2-clause | bsd freebsd | (bsd 2 clause|(2|two) clause bsd|simplified bsd|freebsd)( licen[cs]e)?
bsd-3-clause | bsd | (bsd 3 clause|(3|three) clause bsd|new bsd|modified bsd|revised bsd)( licen[cs]e)?
bsd-3-clause | endorse | neither the name of .{1,80} may be used to endorse or promote products
bsd-4-clause | bsd | (bsd 4 clause|(4|four) clause bsd|original bsd|old bsd)( licen[cs]e)?
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd | bsd berkeley | (berkeley software distribution|bsd)( style)? licen[cs]ed?
mpl-1.0 | mozilla | mozilla public licen[cs]e (version |v)?1 0
mpl-1.1 | mozilla | mozilla public licen[cs]e (version |v)?1 1
mpl-2.0 | mozilla | (subject to the terms of the )?mozilla public licen[cs]e (version |v)?2( 0)?
mpl | mozilla | mozilla public licen[cs]e
mpl-2.0 | mpl | mpl (version |v)?2( 0)?
epl-1.0 | eclipse | eclipse public licen[cs]e (version |v)?1( 0)?
epl-2.0 | eclipse | eclipse public licen[cs]e (version |v)?2( 0)?
epl | eclipse | eclipse public licen[cs]e
edl-1.0 | eclipse | eclipse distribution licen[cs]e
cpl-1.0 | common | common public licen[cs]e( (version |v)?1 0)?
ipl-1.0 | ibm | ibm public licen[cs]e( (version |v)?1 0)?
cddl-1.0 | cddl | cddl( (version |v)?1 0)?
cddl-1.1 | cddl | cddl (version |v)?1 1
cddl | distribution | common development and distribution licen[cs]e
cpal-1.0 | attribution | common public attribution licen[cs]e
eupl-1.1 | european | european union public licen[cs]e (version |v)?1 1
eupl-1.2 | european | european union public licen[cs]e (version |v)?1 2
eupl | european | european union public licen[cs]e
eupl | eupl | eupl( (version |v)?1 \d)?
cecill-2.1 | cecill | cecill (free software )?licen[cs]e( agreement)? (version |v)?2 1
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
cecill | cecill | cecill( licen[cs]e)?
artistic-1.0 | artistic | artistic licen[cs]e (version |v)?1( 0)?
artistic-2.0 | artistic | artistic licen[cs]e (version |v)?2( 0)?
artistic | artistic | (perl )?artistic licen[cs]e
perl | perl | same terms as perl( 5)? itself
psf-2.0 | python | python software foundation licen[cs]e( (version |v)?2)?
python-2.0 | python | python licen[cs]e( (version |v)?2 0)?
ruby | ruby | ruby( s)? licen[cs]e
php-3.0 | php | php licen[cs]e (version |v)?3 0\b(?! 1)
php-3.01 | php | php licen[cs]e (version |v)?3 01
php | php | php licen[cs]e
zend-2.0 | zend | zend (engine )?licen[cs]e
zlib | zlib | zlib( libpng)? licen[cs]e
zlib | express | this software is provided as is without any express or implied warranty in no event will the authors be held liable
libpng | libpng | libpng licen[cs]e
openssl | openssl | openssl licen[cs]e
ssleay | ssleay | (original )?ssleay licen[cs]e
curl | curl | curl licen[cs]e
boost-1.0 | boost | boost software licen[cs]e( (version |v)?1 0)?
wtfpl | wtfpl | wtfpl( (version |v)?2)?
wtfpl | public | do what the f\w+ you want to public licen[cs]e
unlicense | unlicense | (the )?unlicense
unlicense | unencumbered | free and unencumbered software released into the public domain
beerware | beerware | beerware( licen[cs]e)?
beerware | beer | beer ware licen[cs]e
public-domain | domain | (released|placed|dedicated)( in)? ?(in|to|into)? the public domain
public-domain | domain | (this work|this file|this text) is (in the )?public domain
cc0-1.0 | cc0 | cc0( 1 0)?( universal)?
cc0-1.0 | creative | creative commons (zero|0)( 1 0)?( universal)?
cc-pdm | mark | public domain mark( 1 0)?
cc-by-nc-nd-1.0 | cc | cc by nc nd 1 0
cc-by-nc-nd-2.0 | cc | cc by nc nd 2 0
cc-by-nc-nd-2.5 | cc | cc by nc nd 2 5
cc-by-nc-nd-3.0 | cc | cc by nc nd 3 0
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc-sa-1.0 | cc | cc by nc sa 1 0
cc-by-nc-sa-2.0 | cc | cc by nc sa 2 0
cc-by-nc-sa-2.5 | cc | cc by nc sa 2 5
cc-by-nc-sa-3.0 | cc | cc by nc sa 3 0
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-1.0 | cc | cc by nc 1 0
cc-by-nc-2.0 | cc | cc by nc 2 0
cc-by-nc-2.5 | cc | cc by nc 2 5
cc-by-nc-3.0 | cc | cc by nc 3 0
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nc | cc | cc by nc
cc-by-nd-1.0 | cc | cc by nd 1 0
cc-by-nd-2.0 | cc | cc by nd 2 0
cc-by-nd-2.5 | cc | cc by nd 2 5
cc-by-nd-3.0 | cc | cc by nd 3 0
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-nd | cc | cc by nd
cc-by-sa-1.0 | cc | cc by sa 1 0
cc-by-sa-2.0 | cc | cc by sa 2 0
cc-by-sa-2.5 | cc | cc by sa 2 5
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-sa | cc | cc by sa
cc-by-1.0 | cc | cc by 1 0
cc-by-2.0 | cc | cc by 2 0
cc-by-2.5 | cc | cc by 2 5
cc-by-3.0 | cc | cc by 3 0
cc-by-4.0 | cc | cc by 4 0
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv\w+( works)?( \d \d)?( international| unported)?
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike( \d \d)?( international| unported)?
cc-by-nc | creative | creative commons attribution non ?commercial( \d \d)?( international| unported)?
cc-by-nd | creative | creative commons attribution no ?deriv\w+( works)?( \d \d)?( international| unported)?
cc-by-sa | creative | creative commons attribution share ?alike( \d \d)?( international| unported)?
cc-by | creative | creative commons attribution( \d \d)?( international| unported)?
cc | creative | creative commons( licen[cs]ed?)?
cc | creativecommons | creativecommons org licen[cs]es [a-z]+( [a-z]{2}){0,2} \d \d
odbl-1.0 | database | open database licen[cs]e( (version |v)?1 0)?
odc-by-1.0 | data | open data commons attribution licen[cs]e
pddl-1.0 | dedication | (open data commons )?public domain dedication( and)? licen[cs]e
cdla-permissive | data | community data licen[cs]e agreement permissive
cdla-sharing | data | community data licen[cs]e agreement sharing
ogl-uk-3.0 | government | open government licen[cs]e (version |v)?3( 0)?
ogl-uk | government | open government licen[cs]e
etalab-2.0 | ouverte open | (etalab )?(licence ouverte|open licence)( (version |v)?2 0)?
ofl-1.1 | sil | sil open font licen[cs]e( (version |v)?1 1)?
ofl | font | open font licen[cs]e
bitstream-vera | bitstream | bitstream vera fonts? (copyright|licen[cs]e)
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
ms-eula | microsoft | microsoft software licen[cs]e terms
apsl-2.0 | apple | apple public source licen[cs]e( (version |v)?2 0)?
nasa-1.3 | nasa | nasa open source agreement( (version |v)?1 3)?
nposl-3.0 | profit | non profit open software licen[cs]e
osl-3.0 | open | open software licen[cs]e( (version |v)?3 0)?
afl-3.0 | academic | academic free licen[cs]e( (version |v)?3 0)?
ecl-2.0 | educational | educational community licen[cs]e( (version |v)?2 0)?
efl-2.0 | eiffel | eiffel forum licen[cs]e
qpl-1.0 | q | q public licen[cs]e
lppl-1.3c | latex | latex project public licen[cs]e( (version |v)?1 3c?)?
ncsa | ncsa | (university of illinois )?ncsa( open source)? licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
sleepycat | sleepycat | sleepycat licen[cs]e
tcl | tcl | tcl tk licen[cs]e
vim | vim | vim licen[cs]e
w3c | w3c | w3c software( notice)?( and)? licen[cs]e
unicode | unicode | unicode (inc )?licen[cs]e agreement
icu | icu | icu licen[cs]e
intel | intel | intel open source licen[cs]e
watcom-1.0 | sybase | sybase open watcom public licen[cs]e
upl-1.0 | universal | universal permissive licen[cs]e( (version |v)?1 0)?
blueoak-1.0.0 | blue | blue oak model licen[cs]e
mulan-psl-2.0 | mulan | mulan permissive software licen[cs]e( (version |v)?2)?
hippocratic | hippocratic | hippocratic licen[cs]e
parity-7.0 | parity | parity public licen[cs]e
polyform-nc | polyform | polyform non ?commercial licen[cs]e
polyform | polyform | polyform( [a-z]+){1,2} licen[cs]e
bsl-1.1 | business | business source licen[cs]e( (version |v)?1 1)?
sspl-1.0 | server | server side public licen[cs]e( (version |v)?1)?
elastic-2.0 | elastic | elastic licen[cs]e( (version |v)?2 0)?
commons-clause | commons | commons clause( licen[cs]e)?( condition)?
json | evil | software shall be used for good not evil
jpl-image | courtesy | image courtesy of nasa
openrail | responsible | responsible ai licen[cs]e
openrail-m | openrail | (bigscience )?openrail m( licen[cs]e)?
llama | llama | llama \d?( \d)? ?community licen[cs]e
proprietary | proprietary | (this (document|software|text) is )?proprietary and confidential
proprietary | unauthorized | unauthorized (copying|use|reproduction|distribution) .{0,60}(strictly )?prohibited
proprietary | reproduced | no part of this (publication|book|work|document) may be reproduced
proprietary | without | (may not|must not) be (copied|reproduced|distributed) without .{0,30}permission
non-commercial | commercial noncommercial | (for )?non ?commercial use only
personal-use | personal | (for )?personal use only
evaluation | evaluation | for evaluation purposes only
reserved | droits | tous droits (de reproduction )?réservés
reserved | derechos | (todos los )?derechos reservados
reserved | rechte | alle rechte vorbehalten
reserved | diritti | tutti i diritti riservati
reserved | direitos | todos os direitos reservados
reserved | reserved | all rights( are)? reserved
reserved | reserved | some rights reserved
copyright | copyright | copyright( c)? (19|20)\d\d( (19|20)\d\d)?
copyright | copyrighted | copyrighted material
licence-notice | licensed licenced | licen[cs]ed under (the )?([a-z0-9]+ ){1,6}licen[cs]e
licence-notice | license licence | (see|read) the (accompanying |enclosed )?licen[cs]e( file)? for (details|more information)
licence-notice | terms | subject to the( following)? licen[cs]e terms
"""


class Rule(NamedTuple):
    label: str
    keywords: frozenset[str]
    pattern: re.Pattern


@functools.cache
def rules() -> list[Rule]:
    """All rules in their order."""
    parts = [line.split(" | ", 2) for line in RULES.strip().splitlines()]
    return [Rule(label, frozenset(keywords.split()), re.compile(rf"\b(?:{pattern})\b")) for label, keywords, pattern in parts]


@functools.cache
def _places() -> dict[int, list[int]]:
    """Places of the rules in the order, by the hashes of their keywords."""
    found: dict[int, list[int]] = {}
    for place, rule in enumerate(rules()):
        for keyword in rule.keywords:
            found.setdefault(word_hash(keyword), []).append(place)
    return found


@functools.cache
def _phrases() -> list[tuple[str, np.ndarray]]:
    return [(label, np.array([word_hash(word) for word in phrase.split()], np.uint64)) for phrase, label in PHRASES.items()]


class Detection(NamedTuple):
    """A rule's match: words ``begin`` to ``end``."""

    begin: int
    end: int
    place: int
    label: str


def resolve(found: list[Detection]) -> list[Detection]:
    """Drop each detection that lies within a longer one, or in an equal one of an earlier rule."""
    kept: list[Detection] = []
    furthest = -1
    for one in sorted(set(found), key=lambda d: (d.begin, -d.end, d.place)):
        if one.end > furthest:  # all before begin no later, so only their ends matter
            kept.append(one)
            furthest = one.end
    return kept


def detect(text: str, rules: list[tuple[int, Rule]]) -> list[Detection]:
    """What rules find in words joined by single spaces."""
    found = []
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
    for place, rule in rules:
        for match in rule.pattern.finditer(text):
            begin = int(np.searchsorted(spaces, match.start()))
            found.append(Detection(begin, begin + match[0].count(" ") + 1, place, rule.label))
    return resolve(found)


def _scan(texts: pa.Array) -> Iterator[dict]:
    places = _places()
    keywords = np.array(sorted(places), np.uint64)
    for piece in slices(texts):
        words = find_words(piece, ALPHANUMERIC, True)
        rows = [{"n_words": int(n), "n_base": 0, "base": set(), "labels": set(), "matched": 0} for n in np.diff(words.bounds)]
        row_of = words.row
        for label, phrase in _phrases():
            last = len(words.hash) - len(phrase) + 1
            if last <= 0:
                continue
            same = words.hash[:last] == phrase[0]
            for i in range(1, len(phrase)):
                same = same & (words.hash[i : i + last] == phrase[i])
            at = np.flatnonzero(same)
            for a in at[row_of[at] == row_of[at + len(phrase) - 1]].tolist():
                row = rows[row_of[a]]
                place = a - int(words.bounds[row_of[a]])
                row["n_base"] += 1
                row["base"].add(label)
                row["first_word"] = min(place, row.get("first_word", place))
                row["last_word"] = max(place, row.get("last_word", place))
        plain = find_words(piece, _PLAIN, True)  # quotes and dashes beyond ASCII don't hide a keyword
        place = np.minimum(np.searchsorted(keywords, plain.hash), len(keywords) - 1)
        hit = np.flatnonzero(keywords[place] == plain.hash)
        pairs = np.unique(np.stack([plain.row[hit], place[hit]]), axis=1) if len(hit) else np.zeros((2, 0), np.int64)
        data = piece.data.tobytes().translate(_LOWER)
        for r in np.unique(pairs[0]).tolist():
            own = slice(words.bounds[r], words.bounds[r + 1])
            text = b" ".join([data[a:b] for a, b in zip(words.start[own].tolist(), words.end[own].tolist(), strict=True)]).decode()
            opened = {place for k in pairs[1][pairs[0] == r].tolist() for place in places[int(keywords[k])]}
            for found in detect(text, [(place, rules()[place]) for place in sorted(opened)]):
                rows[r]["labels"].add(found.label)
                rows[r]["matched"] += found.end - found.begin
        for row in rows:
            base = row.pop("base")
            row["base_labels"] = ",".join(sorted(base))
            row["labels"] = ",".join(sorted(base | row["labels"]))
            row["score"] = 1 - 1 / (1 + row.pop("matched") + row["n_base"])
            yield row


_PLAIN = ALPHANUMERIC & (np.arange(256) < 128)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_FIELDS = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string", "labels": "string", "score": "double"}
_TYPES = {"long": (T.LongType(), pa.int64()), "string": (T.StringType(), pa.string()), "double": (T.DoubleType(), pa.float64())}


@F.arrow_udf(T.StructType([T.StructField(name, _TYPES[kind][0]) for name, kind in _FIELDS.items()]))
def find_licenses(texts: pa.Array) -> pa.Array:
    """License notices of a text.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and
    ``last_word`` are where the first and the last begin (null if there is none),
    ``labels`` adds what the rules find, and ``score`` grows from 0 towards 1 with
    the number of words in notices. A null or empty text has no words and labels.
    """
    return pa.array(_scan(texts), pa.struct([(name, _TYPES[kind][1]) for name, kind in _FIELDS.items()]))


def with_licenses(documents: DataFrame) -> DataFrame:
    """Every document with its ``license`` findings."""
    bound_batches(documents.sparkSession)
    return documents.withColumn("license", find_licenses("text"))


def scan_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of every document."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_licenses(documents).select("doc_id", "license.*")
