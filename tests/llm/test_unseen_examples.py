"""Evaluate the starter models on synthetic, held-out pages and URLs that did not inform training.

Do not tune the starter tables to these examples: that leakage would invalidate the metrics.
"""

from collections import Counter

from shelfspark.llm import extraction, urls
from shelfspark.llm.starter import models
from tests.llm.support import pages

# Each page's expected main text is delimited by « and ».
PAGES = [
    """<body><div id=top><a href=/>Harbour Post</a> <a href=/local>Local</a> <a href=/s>Sport</a>
    </div><div class=col-8><h1>«Ferry timetable changes in March»</h1><p>«The morning ferry will
    leave twenty minutes earlier from March, the harbour board said on Tuesday.»</p><p>«Islanders
    had asked for the change so that they could reach the first train to the city.»</p>
    <div class=promo-box>Subscribe today and save a third</div><p>«Fares stay as they are until
    the autumn, when the board meets again.»</p></div><div class=col-4><h3>Most read</h3><ul><li>
    <a href=/1>Lighthouse for sale</a><li><a href=/2>School wins chess cup</a></ul></div>
    <div id=bottom>Copyright Harbour Post. <a href=/terms>Terms</a></div></body>""",
    """<body><header><nav><a href=/>Home</a><a href=/r>Recipes</a></nav></header><main><article>
    <h1>«Plain rye bread»</h1><p>«This loaf needs no kneading, only patience and a warm corner of
    the kitchen.»</p><h2>«Ingredients»</h2><ul><li>«500 g rye flour»<li>«400 ml water»<li>«10 g
    salt»</ul><h2>«Method»</h2><ol><li>«Stir everything together and leave it overnight.»<li>«Bake
    in a tin for an hour, and wait a day before cutting.»</ol></article><section class=responses>
    <h3>2 thoughts on this</h3><div class=reply><b>Ana</b><p>I made this twice last week and the
    second loaf came out much better than the first one.</p></div></section></main></body>""",
    """<body><div class=wy-nav-side><a href=i.html>Install</a><a href=c.html>Configure</a></div>
    <div role=main class=document><h1>«Configuring retries»</h1><p>«A failed request is tried again
    after a pause that doubles each time.»</p><pre>«retries = 5»</pre><div class=note><p>«Requests
    that change data are never repeated unless you ask for it.»</p></div><table><tr><th>«Option»
    <th>«Default»<tr><td>«pause»<td>«2 seconds»</table></div><div class=rst-footer-buttons>
    <a href=p.html>Previous</a> <a href=n.html>Next</a></div></body>""",
    """<body><div id=wrapper><ul id=tabs><li><a href=/>Start</a><li><a href=/c>Club</a></ul>
    <div id=left><h2>«Report from the spring regatta»</h2><p>«Eleven boats started in a light
    westerly, which died away completely before the second mark.»</p><p>«The committee shortened the
    course, and the two juniors drifted home ahead of everyone else.»</p></div><div id=right><h4>
    Partners</h4><a href=/a>Quay Chandlery</a><br><a href=/b>The Anchor Inn</a></div></div>""",
    """<body><a class=skip href=#c>Skip to content</a><div class=topnav><a href=/>Help</a></div>
    <main id=c><h1>«Returning a parcel»</h1><p>«You can send anything back within thirty days, as
    long as it is unused and complete.»</p><dl><dt>«Who pays the postage?»<dd>«We do, if you print
    the label from your order page.»<dt>«When do I get my money?»<dd>«Within a week of the parcel
    reaching us.»</dl><form><p>Was this page helpful?</p><button>Yes</button></form></main>""",
    """<body><div class="fixed bottom-0" role=dialog>Wir verwenden Cookies, um diese Seite zu
    verbessern. <button>Einverstanden</button></div><div class="mx-auto prose"><h1>«Der Fluss im
    Winter»</h1><p>«Seit drei Wochen ist der Fluss zugefroren, und die Fähre liegt still am Ufer.»
    </p><blockquote>«So dick war das Eis seit zwanzig Jahren nicht mehr.»</blockquote><p>«Die Stadt
    warnt trotzdem davor, die Fläche zu betreten.»</p></div><div class="flex gap-2"><a href=/x>
    Teilen</a><a href=/i>Impressum</a></div></body>""",
    """<body><ol class=breadcrumb><li><a href=/>Wiki</a><li><a href=/b>Birds</a></ol>
    <div id=content><h1>«Marsh warbler»</h1>
    <p>«The marsh warbler is a small» <a href=/s>«songbird»</a> «that breeds
    in» <a href=/e>«Europe»</a> «and spends the winter far to the south.»</p><h2>«Song»</h2><p>
    «Males imitate dozens of other species, which they learn in their first year.»</p></div>
    <aside><p>Our newsletter brings you one remarkable bird every week, free of charge and without
    adverts.</p></aside><footer>Last edited on 3 May</footer></body>""",
]

BENIGN_URLS = """
    www.citylibrary.example/catalogue/search docs.buildtool.example/guide/plugins
    museum.example/collections/roman-coins www.railtimes.example/stations/north-bridge
    news.valley.example/2026/03/council-budget maths.college.example/courses/probability
    recipes.example/soups/lentil www.weather.example/forecast/tomorrow
    forum.cycling.example/t/chain-keeps-slipping wiki.example/wiki/History_of_chess
    shop.gardentools.example/spades/steel www.hospital.example/patients/visiting-hours
    blog.hiking.example/alps-in-june jobs.example/listing/data-engineer
    archive.example/details/old-maps www.orchestra.example/season/tickets
    zeitung.example/kultur/theater diario.example/deportes/futbol
    support.printer.example/drivers/download www.essexcounty.example/bins/collection-days
""".split()
UNWANTED_URLS = """
    lucky-casino-777.example/free-spins best-poker-bonus.example/deposit
    cheap-pills-online.example/viagra-no-prescription xxx-cams.example/live
    free-movie-torrents.example/crack/keygen secure-login-verify.example/account/update
    track.adserver.example/click/pixel win-a-prize-now.example/claim
    slots.example/jackpot sportsbetting.example/odds/bet-now
""".split()


def test_extractor_word_precision_and_recall_on_unseen_pages(spark):
    html_pages = [page.replace("«", "").replace("»", "") for page in PAGES]
    extracted = [
        Counter(t.split())
        for t in extraction.extract_batch_texts(html_pages, models.extractor(spark))
    ]
    expected = [
        Counter(
            word
            for part in page.split("«")[1:]
            for word in part.partition("»")[0].split()
        )
        for page in PAGES
    ]
    true_positives = sum(
        (predicted & reference).total()
        for predicted, reference in zip(extracted, expected)
    )
    precision, recall = (
        true_positives / sum(map(Counter.total, counts))
        for counts in (extracted, expected)
    )
    assert precision >= 0.9 and recall >= 0.9


def test_url_model_classifies_unseen_urls(spark):
    all_urls = [*BENIGN_URLS, *UNWANTED_URLS]
    pages_df = pages(
        spark,
        [(page_id, f"https://{url}", None) for page_id, url in enumerate(all_urls)],
    )
    blocked_df = urls.classify_urls(pages_df, models.url_model(spark), []).filter(
        "verdict = 'block'"
    )
    blocked_urls = {all_urls[row.page_id] for row in blocked_df.collect()}
    assert len(blocked_urls.intersection(BENIGN_URLS)) <= 0.1 * len(BENIGN_URLS)
    assert len(blocked_urls.intersection(UNWANTED_URLS)) >= 0.8 * len(UNWANTED_URLS)
