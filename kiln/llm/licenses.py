"""Licence notices in documents, found by word triples that line up with a template."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

_GRAM = 3
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    label: str
    words: str
    exact: bool = False
    needed: str = ""  #: words, three at least, that tell the licence from its relatives; they must stand together


#: Phrases that name a licence; they count where all their words follow each other.
PHRASES = (
    Notice("mit", "under the mit license", exact=True),
    Notice("apache-2", "apache license version 2", exact=True),
    Notice("cc-by-nc", "cc by nc", exact=True),
)
#: Opening sentences of common licences and notices; small changes are allowed outside of the needed words.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
           needed="apache license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
           needed="gnu general public license"),
    Notice("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license",
           needed="gnu lesser general public license"),
    Notice("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license",
           needed="gnu affero general public license"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", needed="gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", needed="gnu general public license version 3"),
    Notice("lgpl", "licensed under the gnu lesser general public license", needed="gnu lesser general public license"),
    Notice("agpl", "licensed under the gnu affero general public license", needed="gnu affero general public license"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", needed="mozilla public license v 2"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0", needed="creative commons attribution 4"),
    Notice("cc-by", "licensed under a creative commons attribution license", needed="creative commons attribution license"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike", needed="creative commons attribution sharealike"),
    Notice("cc-by-sa", "licensed under a creative commons attribution share alike", needed="creative commons attribution share alike"),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial", needed="creative commons attribution noncommercial"),
)


def licence_words(text: Column) -> Column:
    """Lower-case runs of letters, digits and non-ASCII characters; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _NO_WORD), "")


def _template_grams(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    rows = []
    for number, notice in enumerate(notices):
        words, own = notice.words.split(), (notice.words if notice.exact else notice.needed).split()
        first = next(at for at in range(len(words)) if words[at:at + len(own)] == own)
        needed = list(range(first, first + len(own) - _GRAM + 1))
        rows += [(number, at, len(words), notice.label, notice.exact, needed, *words[at:at + _GRAM]) for at in range(len(words) - _GRAM + 1)]
    table = spark.createDataFrame(rows, "notice int, notice_at int, length int, label string, exact boolean, needed array<int>, a string, b string, c string")
    return table.withColumn("gram", F.xxhash64("a", "b", "c")).drop("a", "b", "c")


def find_licences(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES, max_shift: int = 3, least_cover: float = 0.8) -> DataFrame:
    """Licence notices of each document.

    All word triples of the documents are joined to the places of the same triple in the templates. Place in the document less
    place in the template is the diagonal; triples of one copy vote for the same diagonal, and words put in or left out move
    the rest to one at most ``max_shift`` away, so that such neighbours are merged. A merged diagonal counts if its triples cover
    ``least_cover`` of the template's words, each counted once, within a span of similar length, and if all triples of the words that the notice
    needs are among them; an exact phrase needs every triple on one diagonal.

    Returns a row for each ``doc_id``: ``n_words``; ``places``, an array of ``label, start, end, exact, cover``. Null and empty
    texts have no words. Rows with the same ``doc_id`` should have the same text and count once; rows without one are left out.
    """
    templates = F.broadcast(_template_grams(docs.sparkSession, notices))
    words = docs.where("doc_id is not null").select("doc_id", licence_words(F.col("text")).alias("words")).select("doc_id", "words", F.size("words").alias("n_words"))
    grams = words.select("doc_id", "n_words", F.posexplode_outer(F.expr(
        f"if(n_words < {_GRAM}, array(), transform(sequence(0, n_words - {_GRAM}), i -> xxhash64(words[i], words[i + 1], words[i + 2])))"
    )).alias("at", "gram"))
    votes = (grams.join(templates, "gram", "left").where("notice is not null or coalesce(at, 0) = 0")  # a row at least for each document
             .groupBy("doc_id", "notice", (F.col("at") - F.col("notice_at")).alias("diagonal"))
             .agg(F.max("n_words").alias("n_words"), F.first("length").alias("length"), F.first("label").alias("label"), F.first("exact").alias("exact"),
                  F.first("needed").alias("needed"), F.collect_set("notice_at").alias("met"), F.min("at").alias("start"), (F.max("at") + _GRAM).alias("end")))
    order = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > max_shift)
    merged = (votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("copy", F.sum("new").over(order))
              .groupBy("doc_id", "notice", "copy")
              .agg(F.max("n_words").alias("n_words"), F.first("length").alias("length"), F.first("label").alias("label"), F.first("exact").alias("exact"),
                   F.first("needed").alias("needed"), F.array_distinct(F.flatten(F.collect_list("met"))).alias("met"), F.min("start").alias("start"), F.max("end").alias("end")))
    covered = F.size(F.array_distinct(F.flatten(F.transform("met", lambda at: F.sequence(at, at + _GRAM - 1)))))
    cover = covered / F.col("length")
    span = F.col("end") - F.col("start")
    holds = (F.size(F.array_except("needed", "met")) == 0) & (F.col("exact") | (cover >= least_cover) & (span <= F.col("length") + 2 * max_shift))
    place = F.struct("label", "start", "end", "exact", cover.alias("cover"))
    return merged.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_list(F.when(holds, place)).alias("places"))
