"""URL filter: host and path rules first, a small text classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path.  It is trained by full-batch gradient descent inside one SQL expression
over a small table of labelled URLs (its size is checked), and gives one weight
per hash bucket.  Everything runs as DataFrame functions: no Python on executors.

A null URL, or one without ``://``, has an empty host and path; it has no
n-grams, so the intercept alone decides.  Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hash buckets, n-gram length and training steps of the classifier.
BUCKETS, GRAM, EPOCHS, RATE, SHRINK = 8192, 4, 300, 4.0, 1e-3
#: Most labelled URLs the one-expression training accepts.
MOST_LABELLED = 2000

#: (verdict, host, path prefix); a rule fits the host and all its subdomains.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

#: Made-up host names for training: what unwanted and ordinary sites are called.  Both kinds come with and without
#: hyphens; some ordinary names hold parts of unwanted ones.
BLOCKED_NAMES = """
    bestcasino royal-casino casinobonus onlinecasino24 vegas-slots megaslots slots-jackpot jackpotcity-play
    poker-room pokerstars-bonus livepoker roulette-online betting-tips sportsbetting bet-now bets4u luckybets
    bingo-bonus lotto-winner lottery-prize discount-pharmacy pharmacy-rx rxpills pills-direct buy-viagra viagra-shop
    cialis-discount generic-meds meds-online dietpills weightloss-miracle steroids-shop no-prescription
    fatburner-deal porn-tube freeporn sex-cams sexchat-live livecams xxx-videos xxxmovies adult-dating adultvideos
    hot-singles naked-girls escort-service erotic-chat nude-pics hookup-tonight milf-dating payday-loans fastloans
    easy-loan-now instant-cash quickcash earn-money-fast make-money-home getrich-quick free-money crypto-doubler
    bitcoin-giveaway forex-profit binary-profits free-iphone free-gift-cards giftcard-winner claim-prize prizewinner
    free-ringtones free-download-crack warez-downloads cracked-software keygen-serials serialz torrent-movies
    free-movies-hd watch-free-streams replica-watches fake-handbags cheap-replicas cheap-followers buy-likes
    buy-backlinks seo-backlinks link-exchange linkbuilder spam-mailer bulk-email-spam mailspam clickbait-ads
    adserver ads-network popup-ads adclicks banner-ads click-tracker tracking-pixel track-clicks malware-host
    virus-alert-fix phishing-login secure-login-verify account-verify-now fake-passport essay-writers-cheap""".split()
ORDINARY_NAMES = """
    library city-library weather weather-report daily-news city-news gardening garden-club university
    state-university recipes family-recipes history local-history science science-museum thermal theatre northern
    notion anthem bright mentor charity therapist another stationery bookshop old-books cycling-club bike-repair
    football-results sports-centre swimming tennis-school chess-club railway bus-timetable airport harbour-tours
    travel-guide mountain-huts hiking-trails camping hotel-garden bakery coffee-house restaurant wine-region
    cheese-makers farm-shop organic-farm farmers-market butcher fishing-port veterinary animal-shelter dog-training
    bird-watching botany forestry geology astronomy physics-lab chemistry mathematics statistics-office linguistics
    dictionary encyclopedia philosophy law-journal court-records parliament ministry town-hall city-council
    fire-brigade police-station hospital dentist family-doctor health-service pharmacology nursing-school
    kindergarten primary-school high-school evening-classes language-course translation music-school concert-hall
    orchestra jazz-festival film-archive cinema photo-gallery art-museum painting pottery woodwork knitting
    sewing-patterns furniture kitchen-design architecture building-supplies hardware-store plumbing electrician
    solar-energy wind-power water-supply recycling car-repair motorcycle engineering robotics open-source
    software-docs python-tutorial code-review web-design data-center forum-support photography job-board insurance
    savings-bank accounting tax-advice notary real-estate moving-company post-office newspaper magazine
    radio-station podcast blog-notes my-diary free-time freedom-house free-university addresses adventure-trips
    advisor trackside race-track linked-data winter-sports window-cleaning better-living alphabet essex-county
    middlesex adult-education spamalot-musical cheapside-market betty-bakes moneyhistory-museum""".split()
#: Addresses that a site of either kind may have.
FORMS = ["https://%s.com/", "https://www.%s.org/about.html", "http://%s.net/index.php?id=3", "https://blog.%s.de/2021/05/post",
         "http://www.%s.co.uk/news/17", "https://shop.%s.fr/item/204", "https://%s.example.com/en/12", "http://m.%s.info/a/b/c",
         "https://en.%s.es/page/9.html"]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``(url, blocked, name)``: the names above in forms that go round them, three for an unwanted and two for an ordinary name.

    So both kinds have about as many addresses, and neither is the verdict on what is unknown.
    """
    names = [(name, label, i) for label, group in ((1, BLOCKED_NAMES), (0, ORDINARY_NAMES)) for i, name in enumerate(group)]
    rows = [F.struct(F.lit(FORMS[(i + 3 * k) % len(FORMS)] % name).alias("url"), F.lit(label).alias("blocked"), F.lit(name).alias("name"))
            for name, label, i in names for k in range(2 + label)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of a URL; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def gram_buckets(host: Column, path: Column) -> Column:
    """Distinct hash buckets of the character n-grams of host and path, kept apart."""
    def grams(text: Column, mark: str) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.greatest(F.length(padded) - (GRAM - 1), F.lit(1))))
        return F.transform(F.coalesce(places, F.array().cast("array<int>")), lambda i: F.pmod(
            F.xxhash64(F.lit(mark), padded.substr(i, F.lit(GRAM))), F.lit(BUCKETS)).cast("int"))

    return F.array_distinct(F.concat(grams(host, "host"), grams(path, "path")))


def train(labelled: DataFrame) -> tuple[list[float], float]:
    """Weights by bucket and the intercept, from ``(url, blocked)`` rows.

    Rows without a label are left out.  An empty table gives zero weights.
    """
    host, path = url_parts(F.col("url"))
    rows = labelled.where("blocked is not null").select(
        gram_buckets(host, path).alias("grams"), F.col("blocked").cast("double").alias("label"))
    count = rows.count()
    if count > MOST_LABELLED:
        raise ValueError(f"{count} labelled URLs; at most {MOST_LABELLED} are trained on at once")
    if not count:
        return [0.0] * BUCKETS, 0.0
    # One row: the labelled URLs, and for every bucket the URLs that have it (arrays count from 0).
    table = rows.agg(F.array_sort(F.collect_list(F.struct("grams", "label"))).alias("urls"))
    having = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), lambda b: F.filter(
        F.sequence(F.lit(0), F.size("urls") - 1), lambda i: F.array_contains(F.get(F.col("urls"), i)["grams"], b)))
    # The aggregate keeps the optimizer from moving this list into the loop over the epochs.
    table = table.select("urls", having.alias("having")).groupBy().agg(
        *[F.first(F.col(name)).alias(name) for name in ("urls", "having")])
    step = f"""
        aggregate(sequence(1, {EPOCHS}),
          struct(array_repeat(0D, {BUCKETS}) AS w, 0D AS b),
          (m, epoch) -> aggregate(
            array(transform(urls, u -> 1 / (1 + exp(-(m.b + aggregate(u.grams, 0D, (s, g) -> s + get(m.w, g))
                / sqrt(size(u.grams) + 1)))) - u.label)),
            m,
            (old, errors) -> struct(
              zip_with(old.w, having, (w, who) -> w * (1 - {RATE * SHRINK}) - {RATE} / size(urls)
                * aggregate(who, 0D, (s, i) -> s + get(errors, i) / sqrt(size(get(urls, i).grams) + 1))) AS w,
              old.b - {RATE} / size(urls) * aggregate(errors, 0D, (s, e) -> s + e) AS b)))"""
    model = table.select(F.expr(step).alias("m")).select("m.w", "m.b").first()
    return list(model["w"]), float(model["b"])


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]] = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, score, verdict)`` for every row of ``pages``.

    ``rule`` is the longest fitting rule, ``score`` the classifier's probability
    that the URL is unwanted.  The verdict is the rule's where one fits, else
    ``block`` for a score of at least one half.
    """
    weights, intercept = train(labelled)
    host, path = url_parts(F.col(url_col))
    parts = pages.select(id_col, host.alias("host"), path.alias("path"))
    fits = [F.when(((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(start),
                   F.struct(F.lit(len(name + start)).alias("size"), F.lit(name + start).alias("rule"),
                            F.lit(verdict).alias("verdict"))) for verdict, name, start in rules]
    best = F.greatest(*fits, F.lit(None).cast("struct<size:int,rule:string,verdict:string>"))
    grams = gram_buckets(F.col("host"), F.col("path"))
    total = F.aggregate(grams, F.lit(0.0), lambda s, g: s + F.get(F.lit(weights), g))
    score = 1 / (1 + F.exp(-(F.lit(intercept) + total / F.sqrt(F.size(grams) + 1))))
    return (parts.withColumns({"best": best, "score": score})
            .select(id_col, "host", "path", F.col("best.rule").alias("rule"), "score",
                    F.coalesce("best.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
                    .alias("verdict")))
