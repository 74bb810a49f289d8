"""The search training-set build as a chain of parameterised, saveable ML stages.

Each step is a ``pyspark.ml.Transformer`` with typed ``Param``s and default read/write
support, so a ``PipelineModel`` of them can be saved with its parameters, loaded elsewhere and
run again. Stages are pure: reference tables (rules, tags) are named by path parameters and
read when the stage runs; nothing is written until the caller writes the result.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.columns import rewrite_url
from tagloom.operators import search as S
from tagloom.sources.tables import SCHEMAS


class _Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def setParams(self, **kwargs):
        return self._set(**kwargs)


class ExplodeHits(_Stage):
    """Latest status-200 page per (query, offset) below ``pages`` pages -> one row per photo hit."""
    pages = Param(Params._dummy(), "pages", "number of result pages kept per query", TypeConverters.toInt)
    page_size = Param(Params._dummy(), "page_size", "hits per page", TypeConverters.toInt)

    @keyword_only
    def __init__(self, pages: int = 100, page_size: int = 10):
        super().__init__()
        self._setDefault(pages=100, page_size=10)
        self._set(**self._input_kwargs)

    def _transform(self, responses: DataFrame) -> DataFrame:
        limit = self.getOrDefault(self.pages) * self.getOrDefault(self.page_size)
        latest = S.latest_ok_pages(responses, max_offset=limit)
        hits = S.photo_hits(S.explode_hits(latest, keep=["query", "offset", "response_id"]))
        return hits.select("query", "offset", "response_id", "position", "rank", "content_url")


class AttachClassLabels(_Stage):
    """Join hits to the classes of the search rules (read from ``rules_path``) requesting their query."""
    rules_path = Param(Params._dummy(), "rules_path", "Parquet path of the request rules", TypeConverters.toString)

    @keyword_only
    def __init__(self, rules_path: str = ""):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, hits: DataFrame) -> DataFrame:
        rules = hits.sparkSession.read.schema(SCHEMAS["request_labels"]).parquet(self.getOrDefault(self.rules_path))
        return S.label_hits(hits, rules)


class CapPerClass(_Stage):
    """Keep at most ``n`` hits per (project, tag_name), smallest (rank, query) first."""
    n = Param(Params._dummy(), "n", "hits kept per class", TypeConverters.toInt)

    @keyword_only
    def __init__(self, n: int = 200):
        super().__init__()
        self._setDefault(n=200)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return S.cap_per_class(df, self.getOrDefault(self.n))


class DropNulls(_Stage):
    """Drop rows with a null in any of ``columns``."""
    columns = Param(Params._dummy(), "columns", "columns that must be non-null", TypeConverters.toListString)

    @keyword_only
    def __init__(self, columns: list[str] | None = None):
        super().__init__()
        self._setDefault(columns=["content_url"])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return S.drop_incomplete(df, self.getOrDefault(self.columns))


class CollapsePerUrl(_Stage):
    """One row per (project, content_url); ``keep`` is 'last' or 'all'."""
    keep = Param(Params._dummy(), "keep", "'last' or 'all'", TypeConverters.toString)

    @keyword_only
    def __init__(self, keep: str = "last"):
        super().__init__()
        self._setDefault(keep="last")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return S.collapse_urls(df, self.getOrDefault(self.keep))


class RewriteDomain(_Stage):
    """``url`` = ``content_url`` with every ``old`` replaced by ``new``."""
    old = Param(Params._dummy(), "old", "text to replace", TypeConverters.toString)
    new = Param(Params._dummy(), "new", "replacement", TypeConverters.toString)

    @keyword_only
    def __init__(self, old: str = "shop.example.com", new: str = "assets.example.com"):
        super().__init__()
        self._setDefault(old="shop.example.com", new="assets.example.com")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("url", rewrite_url(F.col("content_url"), self.getOrDefault(self.old),
                                                self.getOrDefault(self.new)))


class ResolveTagIds(_Stage):
    """Attach the first-created tag id (tags read from ``tags_path``); unresolved classes drop."""
    tags_path = Param(Params._dummy(), "tags_path", "Parquet path of the tag table", TypeConverters.toString)

    @keyword_only
    def __init__(self, tags_path: str = ""):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        tags = df.sparkSession.read.schema(SCHEMAS["vision_tags"]).parquet(self.getOrDefault(self.tags_path))
        out = df.join(S.first_tag_ids(tags), ["project", "tag_name"], "inner")
        return out.select("project", F.col("content_url").alias("source_url"), "url", "tag_name", "tag_id",
                          F.col("class_ord").cast("int").alias("class_ord"), F.col("rank").cast("long").alias("rank"))


def training_set_chain(rules_path: str, tags_path: str, pages: int = 100, cap: int = 200,
                       old: str = "shop.example.com", new: str = "assets.example.com") -> PipelineModel:
    """The search training-set build as a ``PipelineModel`` of stages."""
    return PipelineModel(stages=[
        ExplodeHits(pages=pages), AttachClassLabels(rules_path=rules_path), CapPerClass(n=cap),
        DropNulls(columns=["content_url"]), CollapsePerUrl(keep="last"), RewriteDomain(old=old, new=new),
        ResolveTagIds(tags_path=tags_path)])
