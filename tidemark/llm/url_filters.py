"""Decides which pages to keep by their address: by rules first, by a model for the rest.

The model is a logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import read_table

#: (verdict, host and path).  A rule fits its host and the subdomains, for paths that begin so.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Words and invented site names of the kinds that a text corpus does without: gambling, adult
#: sites, medicine shops, advertising and link farms.
UNWANTED = """
casino-bonus casino-royal win-big lucky-win online-casino bets-today sport-bets betting-odds poker-win
adult-video adult-chat xxx-cams hot-adult sex-x cheap-meds pills-shop buy-pills cheap-viagra ads-server
ads-click click-track ad-track track-pixel spam-links link-farm seo-spam casino poker roulette jackpot slots
blackjack betting bets wager gamble winner vegas-casino casino-games casino-club adult porn xxx sex escort nude
naked erotic sexy-girls porn-videos adult-dating live-sex pills viagra cialis pharmacy tramadol meds diet-pills
pills-store online-pharmacy discount-meds cheap-drugs ads adserver banner popup tracker clicks ads-network
web-ads banner-ads pixel-tracker spam backlinks links-exchange spam-blog buy-backlinks content-farm free-links
free-money
"""
#: Words and invented site names of other kinds; more of them, as most sites are wanted.
WANTED = """
library garden weather town-news museum school history recipes software-docs science travel music university
poems theatre astronomy city-council open-data archive language mountain nature railway health-advice law-review
physics table-tennis portable-radio education national-park information vegetables translation stables nutrition
tradition sustainable notable-people foundation collection notation constable fashion cable-cars chemistry
gardening old-maps family bicycle kitchen painting local-news harbour the-times farmers motion station hospital
airport biology geography forest river island village market bridge castle church temple football tennis hockey
athletics sailing climbing hiking fishing camping horses dogs cats birds insects flowers novels poetry drama
cinema photography sculpture architecture design fashion-history crafts knitting pottery woodwork economy
politics elections parliament courts law police army navy aviation space planets stars climate energy
engineering computers programming databases networks security robotics electronics mathematics statistics
medicine-journal anatomy dentistry nursing vaccines surgery diet-research exercise sleep children parents
teachers students college academy kindergarten exams homework dictionary grammar translation-forum encyclopedia
newspapers magazine radio television weather-maps traffic trains buses bikes cars motorcycles trucks ships
free-library free-press free-courses adult-learning winter window twins ad-astra track-cycling spanish farmland
bread cheese coffee tea wine soup vegetarian restaurants hotels beaches mountains-guide deserts lakes
"""
#: Each name is learned in these forms, so that only the name tells the kinds apart.
FORMS = ("http://{}.example.com/en/12", "https://www.{}.example.org/de/page.html",
         "http://blog.{}.example.net/fr/345/", "https://m.{}.example.com/es/7")
#: Wanted addresses count so much more in training, as most sites are wanted.
WANTED_WEIGHT = 2.5


def host_of(url: Column) -> Column:
    """From the first "://" up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits as (``rule``, ``verdict``), or null; equally long ones in their order."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in reversed(sorted(rules, key=lambda r: -len(r[1]))):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def ngrams(host: Column, path: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """Character n-grams of the address, with its ends marked."""
    address = F.concat(F.lit("^"), host, path, F.lit("$"))
    return F.concat(*[F.transform(F.sequence(F.lit(1), F.greatest(F.length(address) - n + 1, F.lit(1))),
                                  lambda i, n=n: F.substring(address, i, F.lit(n))) for n in sizes])


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``url`` and ``unwanted`` (0 or 1)."""
    rows = [(form.format(name), float(unwanted)) for unwanted, names in ((1, UNWANTED), (0, WANTED))
            for name in names.split() for form in FORMS]
    return spark.createDataFrame(rows, "url string, unwanted double")


def fit(labelled: DataFrame, buckets: int = 1 << 16) -> PipelineModel:
    """A model of ``unwanted`` for a table of labelled ``url``\\ s."""
    grams = ngrams(host_of(F.col("url")), path_of(F.col("url")))
    stages = [HashingTF(inputCol="ngrams", outputCol="features", numFeatures=buckets, binary=True),
              LogisticRegression(labelCol="unwanted", weightCol="weight", regParam=0.0005, standardization=False)]
    weight = F.when(F.col("unwanted") == 0, WANTED_WEIGHT).otherwise(1.0)
    return Pipeline(stages=stages).fit(
        labelled.select("unwanted", weight.alias("weight"), grams.alias("ngrams")).coalesce(1))


def judge(df: DataFrame, model: PipelineModel, id_column: str = "page_id", url_column: str = "url",
          rules=RULES) -> DataFrame:
    """(id, ``host``, ``path``, ``rule``, ``verdict``, ``unwanted``: the model's probability), one row per row.

    An address without a scheme, or a null one, has empty parts, fits no rule and is left to
    the model.  Other columns are ignored.
    """
    url = F.col(url_column)
    parts = df.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    scored = model.transform(parts.withColumn("ngrams", ngrams(F.col("host"), F.col("path"))))
    unwanted = F.get(vector_to_array("probability"), F.lit(1))
    rule = rule_for(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(rule["verdict"], F.when(unwanted >= 0.5, "block").otherwise("allow"))
    return scored.select(F.col("id").alias(id_column), "host", "path", rule["rule"].alias("rule"),
                         verdict.alias("verdict"), unwanted.alias("unwanted"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages of the corpus to keep, by the built-in rules and labelled addresses."""
    return judge(read_table(spark, root, "pages"), fit(labelled_urls(spark)))
