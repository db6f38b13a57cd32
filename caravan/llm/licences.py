"""Finding licence texts in documents by their likeness to templates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.8

# Public licence notices and the one-line statements that documents use in their place.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included "
        "in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS "
        "IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN "
        "NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT "
        "OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
        "to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the "
        "License for the specific language governing permissions and limitations under the "
        "License.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version. This program is "
        "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
        "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
        "General Public License for more details. You should have received a copy of the GNU "
        "General Public License along with this program. If not, see "
        "<https://www.gnu.org/licenses/>.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version.",
    ),
    "LGPL-3.0": (
        "This library is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
    ),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version.",
    ),
    "BSD": (  # how all of this family begin
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: 1. Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: 1. Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. 3. Neither the name of the copyright holder "
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED "
        "BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
        "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER "
        "OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
        "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
        "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON "
        "ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
        "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF "
        "ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License.",
                  "Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-3.0": ("Licensed under CC BY 3.0.",
                  "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License.",
                     "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License.",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
}

# Word pairs that tell related licences apart. A passage must have all of them that its template has.
TELLING = (
    "version 2", "version 3", "gnu general", "lesser general", "bsd 2", "bsd 3", "endorse or",
    "by 3", "by 4", "by sa", "sa 4", "by nc", "nc 4", "attribution 3", "attribution 4",
    "attribution sharealike", "sharealike 4", "attribution noncommercial", "noncommercial 4",
)


def words(text: Column) -> Column:
    """The lower-cased ASCII words and numbers of a text."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^a-z0-9]+", " ")), " ")


def word_pairs(found: Column) -> Column:
    """The pairs of neighbouring words."""
    following = F.slice(found, F.lit(2), F.greatest(F.size(found) - 1, F.lit(0)))
    return F.array_compact(F.zip_with(found, following, lambda a, b: F.concat(a, F.lit(" "), b)))


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def passages_like(pairs: Column, template: Column, similarity: float) -> Column:
    """The passages of a text, given as its word pairs, that are as similar to the template: from
    one pair that the template has to another, with about as many between them."""
    size = template["size"]
    least = F.ceil(size * similarity / (2 - similarity)).cast("int")
    step = F.greatest(F.lit(1), F.floor(size / 8).cast("int"))

    def passage(first: Column, last: Column) -> Column:
        return once(F.slice(pairs, first + 1, last - first + 1), lambda own: F.struct(
            F.when(F.size(F.array_except(template["telling"], own)) == 0,
                   -2.0 * F.size(F.array_intersect(own, template["pairs"]))
                   / (F.size(F.array_distinct(own)) + size)).otherwise(0.0).alias("unlike"),
            (-size).alias("order"), template["name"].alias("licence"), first.alias("first"),
            last.alias("last")))

    def from_each(places: Column) -> Column:
        def ends(first: Column, at: Column) -> Column:
            low, high = at + least - 1, F.least(F.size(places) - 1, at + 2 * size)
            some = F.when(low <= high, F.array_union(F.sequence(low, high, step), F.array(high)))
            near = F.filter(F.transform(some, lambda i: F.get(places, i)),
                            lambda last: last - first < 2 * size)
            return F.coalesce(F.transform(near, lambda last: passage(first, last)), F.array())

        return F.flatten(F.transform(places, ends))

    places = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1),
                      lambda i: F.array_contains(template["pairs"], F.get(pairs, i)))
    return F.filter(once(places, from_each), lambda p: p["unlike"] <= -similarity)


def apart(passages: Column, none: Column) -> Column:
    """The most similar passages of which no two overlap."""
    return F.reduce(F.array_sort(passages), none, lambda kept, p: F.when(
        F.exists(kept, lambda k: (k["first"] <= p["last"]) & (p["first"] <= k["last"])), kept)
        .otherwise(F.concat(kept, F.array(p))))


def find_licences(docs: DataFrame, id: str = "doc_id", text: str = "text",
                  templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
                  similarity: float = SIMILARITY) -> DataFrame:
    """``(id, line, licence, similarity)`` for every passage whose word pairs have a Dice
    coefficient of at least ``similarity`` with a template, wherever its lines break and whatever
    stands around it; ``line`` is the one where it begins, counted from 1. Of passages that overlap
    the most similar one is reported, and of equal ones that of the longest template. A passage that
    lacks what tells the template's licence from its relatives, such as the version, isn't reported.

    A passage can only be so similar if it has most of the template's pairs, so texts that don't
    have them are passed over. Null and empty texts have no licence. Rows that repeat are reported
    each.
    """
    known = docs.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"),
                 F.array_distinct(word_pairs(words(F.lit(template)))).alias("pairs"))
        for name, texts in sorted(templates.items()) for template in texts])).alias("t"))
    known = known.select("t.*").collect()
    ratio = similarity / (2 - similarity)
    table = F.array(*[
        F.struct(F.lit(r.name).alias("name"), F.lit(len(r.pairs)).alias("size"),
                 F.array(*map(F.lit, r.pairs)).alias("pairs"),
                 F.array(*[F.lit(t) for t in TELLING if t in r.pairs]).cast("array<string>")
                 .alias("telling")) for r in known])
    every = F.array(*map(F.lit, sorted({pair for r in known for pair in r.pairs})))
    fewest = min(len(r.pairs) for r in known) * ratio

    def possible(shared: Column) -> Column:
        return F.when(F.size(shared) >= fewest, F.filter(table, lambda t: (
            F.size(F.array_intersect(shared, t["pairs"])) >= t["size"] * ratio)))

    near = docs.select(
        F.col(id).alias("id"), F.col(text).alias("text"),
        once(F.array_intersect(word_pairs(words(F.col(text))), every), possible).alias("near"))
    placed = F.flatten(F.transform(F.split("text", "\n"), lambda line, i: F.transform(
        F.filter(words(line), lambda w: w != ""),
        lambda w: F.struct(w.alias("word"), (i + 1).alias("line")))))
    none = F.expr("cast(array() as array<struct<unlike:double, order:int, licence:string, "
                  "first:int, last:int>>)")
    found = (near.where(F.size("near") > 0).select("id", "near", placed.alias("placed"))
             .select("id", "placed", once(word_pairs(F.col("placed.word")), lambda pairs: apart(
                 F.flatten(F.transform("near", lambda t: passages_like(pairs, t, similarity))),
                 none)).alias("found")))
    return (found.select("id", "placed", F.explode("found").alias("p"))
            .select(F.col("id").alias(id), F.get("placed.line", F.col("p.first")).alias("line"),
                    "p.licence", (-F.col("p.unlike")).alias("similarity")))
