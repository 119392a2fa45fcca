"""A small labelled URL dataset for bootstrapping a filter until a team has its own labels.

All URLs are synthetic and use reserved example domains. Both classes share the same domains and language
path prefixes, so those do not leak the label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmframe.runtime import create_small_df

# Blocked by host: gambling, drug sales, adult content, advertising, piracy and fraud.
BLOCKED_HOSTS = """
    royal-casino.example.com/en/welcome www.casinoparadise.example.org/de/2041 m.luckycasino24.example.net/fr/jeux
    livecasino-bonus.example/es/inicio casino-jackpot.test/news/118 www.jackpot-slots.example.com/en/77.html
    slots-and-poker.example.net/de/start pokerbonus.example.org/articles/5 www.poker-slots.test/fr/aide
    sportbets.example.com/en/today www.top-bets.example.net/es/930/ bets-bonus.example/about
    discount-pills.example.org/en/512 www.pills-online.example.com/de/angebot dietpills-pharma.example.net/fr/8260
    www.pharma-norx.example/help norx-pills.test/es/tienda cheap-pharma.example.com/en/order
    xxx-videos.example.net/en/new www.adult-cams.example.com/de/4410.html adultxxx.example.org/es/3
    porn-tube.example/fr/1975 www.freeporn.test/articles/20 xxxporn-cams.example.com/en/live
    ads.adserver.example.net/en/6083 popup-ads.example.org/de/home clicktracker.example.com/fr/19
    track.ads-network.example/news www.warez-crack.example.net/es/programas free-warez.example.org/en/7302/
    crack-keygen.test/de/liste www.win-free-prize.example.com/en/you prize-lottery.example.net/fr/gagnant
    lottery-win.example.org/es/264 cheap-replica.example/de/uhren www.replica-discount.test/en/905.html
""".split()

# Blocked by path, on hosts that are otherwise allowed: redirects, injected spam, logins and downloads.
BLOCKED_PATHS = """
    citynews.example.com/adclick/redirect/4471 www.recipes.example.org/en/adclick/banner
    forum.hiking.example.net/de/redirect/adclick weather.example/tracking/pixel.gif
    www.cinema.test/es/tracking/banner.gif blog.gardening.example.com/fr/affiliate/redirect
    school.example.org/uploads/online-casino.html www.choir.example.net/uploads/buy-pills
    museum.example/uploads/poker-bonus-77 bakery.test/uploads/xxx-porn www.library.example.com/verify-account/login
    travel.example.org/en/login/verify-password m.chess.example.net/secure-login/verify.php
    manuals.example/download/keygen-crack.exe www.photos.test/de/download/crack.exe
    robotics.example.com/affiliate/banner/208
""".split()

# Benign pages: news, reference, education, hobbies, shops and public institutions.
ALLOWED_URLS = """
    citynews.example.com/en/4471 www.recipes.example.org/en/soups forum.hiking.example.net/de/2290
    weather.example/es/madrid www.cinema.test/es/estrenos blog.gardening.example.com/fr/roses
    school.example.org/timetable.html www.choir.example.net/concerts/ museum.example/de/sammlung/77
    bakery.test/fr/pains www.library.example.com/catalogue/1850 travel.example.org/en/3046/
    m.chess.example.net/en/openings manuals.example/printers/guide.pdf www.photos.test/de/alpen
    robotics.example.com/articles/208 encyclopedia.example.org/wiki/volcano www.university.example.net/fr/6127
    docs.compiler.example/reference/types www.townhall.test/de/termine science.example.com/es/5519.html
    www.bookshop.example.org/de/8834 m.football.example.net/es/liga blog.knitting.example/en/961
    www.hospital.test/about history.example.com/fr/1789/ www.jazzclub.example.org/fr/7753.html
    railway.example.net/en/help www.dictionary.example/es/palabra astronomy.test/news/4068 m.birds.example.com/de/312
    www.theatre.example.org/es/2675 maths.example.net/de/9140.html www.furniture.example/en/tables poetry.test/fr/645
    www.court.example.com/en/rulings/88 m.farming.example.org/de/5902/ www.bicycles.example.net/fr/atelier
    languages.example/en/7486 www.radio.test/en/today architecture.example.com/es/inicio
    blog.parents.example.org/en/1237.html www.geology.example.net/es/6390 opensource.example/projects/new
    www.harbour.test/de/start nordwind.example.com/de/4853 www.oakfield.example.org/en/home
    m.lumiere.example.net/fr/3718 blog.kestrel.example/en/9524/ www.tramontana.test/es/8061
    yamabiko.example.com/en/2906.html www.brightwater.example.org/fr/570 elmstead.example.net/en/6745
    www.quartier.example/fr/1482 m.sonnenhof.test/de/7219.html www.riverside.example.com/es/3364/
    blog.almendro.example.org/es/9877 thornbury.example.net/news/150 www.vandermeer.example/de/5038
    hearthstead.test/en/welcome www.example.com/ example.org/en/ www.example.net/contact
""".split()


def starter_labels(spark: SparkSession) -> DataFrame:
    """Return the seed dataset (``url``, ``blocked``) for :func:`filmframe.llm.url_filter.fit_url_model`."""
    rows = [
        (f"https://{url}", url not in ALLOWED_URLS)
        for url in (*BLOCKED_HOSTS, *BLOCKED_PATHS, *ALLOWED_URLS)
    ]
    return create_small_df(spark, rows, "url string, blocked boolean")
