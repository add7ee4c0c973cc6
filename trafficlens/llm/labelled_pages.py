"""Example pages from which main-text extraction learns its weights.

The pages are made up. ``data-label="main"`` marks the element that holds a page's main
text, ``data-label="other"`` what does not belong to it, also where it lies inside. Their class
names are those that mean a part of a page; words that an article's own sections carry as
well, such as "side" or "message", tell nothing.
"""

PAGES = [
    """<html><body><header class="header masthead" data-label="other"><a href="/">Morning Herald</a> <span>Tuesday edition</span></header>
    <nav class="menu navbar" data-label="other"><ul><li><a>Home</a></li><li><a>World</a></li><li><a>Sport</a></li></ul></nav>
    <article class="article post" data-label="main"><h1>River path opens again</h1><p>The path along the river opened again on Monday after two months of work on the banks.</p>
    <p>Walkers had used a longer way through the old town since the floods of early spring.</p>
    <div class="ad advert advertisement" data-label="other">Shoes for every walk, now at half price</div>
    <p>The town plans to plant forty trees there before winter and to add benches.</p></article>
    <aside class="sidebar widget related" data-label="other"><h3>Most read</h3><ul><li>Ten soups for autumn</li><li>Bus times change</li></ul></aside>
    <section class="comments comment discussion" id="comments" data-label="other"><p>Ann: I walked there today and it is lovely.</p><p>Ben: The benches are late again.</p></section>
    <footer class="footer copyright" data-label="other">All rights reserved. Contact. Imprint.</footer></body></html>""",
    """<html><body><div class="cookie consent notice banner" role="alert" data-label="other"><p>We use cookies to keep this site running. Accept or decline.</p></div>
    <div class="header" role="banner" data-label="other"><p>City library</p></div><div class="navigation nav breadcrumb breadcrumbs" role="navigation" data-label="other"><a>Start</a> <a>News</a></div>
    <main class="main" role="main" data-label="main"><h2>Reading hours for children</h2><p>From October the library reads to children every Wednesday afternoon at three.</p>
    <blockquote>Children who are read to ask better questions, says the head of the library.</blockquote>
    <ul><li>Bring a cushion for the floor of the hall</li><li>Younger guests need somebody with them</li></ul></main>
    <form class="newsletter subscribe signup" data-label="other"><p>Enter your address to get our letter</p><label>Address</label></form>
    <div class="promo promotion sponsored sponsor" data-label="other"><p>Sponsored: glasses made in one hour</p></div>
    <div id="footer" class="disclaimer" role="contentinfo" data-label="other"><p>Opening hours and legal notes</p></div></body></html>""",
    """<html><body><div id="menu" class="topbar toolbar" data-label="other"><a>Recipes</a><a>Shop</a><a>Login</a></div>
    <div id="content" class="content entry text" data-label="main"><h1>Bread without kneading</h1><p>Mix flour, salt, yeast and water in a bowl in the evening and leave it under a cloth.</p>
    <p>In the morning fold the dough twice, let it rest and heat the oven with a pot inside.</p><table><tr><td>Flour, four hundred grams</td><td>Water, three hundred grams</td></tr></table>
    <pre>Bake covered for half an hour, then open for ten minutes</pre></div>
    <div class="share social sharing follow" data-label="other"><a>Share</a> <a>Follow us</a></div>
    <div class="recommended recommendations popular trending" data-label="other"><p>More recipes you may like</p><p>Soup with beans</p></div>
    <div class="replies reply respond disqus" data-label="other"><p>Carla writes: mine came out flat.</p><p>Dan writes: use a hotter oven.</p></div>
    <div class="popup modal overlay dialog" role="dialog" data-label="other"><p>Sign up today and save on your first order</p></div></body></html>""",
    """<html><body><div class="ads adsbygoogle banner" data-label="other"><p>New phones from the shop next door</p></div>
    <div class="search searchbox" role="search" data-label="other"><p>Search this site</p></div>
    <section class="story body" itemprop="articlebody" data-label="main"><h1>Why geese fly in a line</h1><h2>Less work for those behind</h2><p>Each bird rides on the air that rises from the wing of the bird before it.</p>
    <figure><figcaption>Geese over the lake in November</figcaption></figure><p>They change places on the way, so that no bird leads for long and all arrive rested.</p></section>
    <div class="alert notification notices" data-label="other"><p>Service will be down on Sunday night for repairs</p></div>
    <div class="rail complementary" role="complementary" data-label="other"><p>Write for us. Jobs. Archive.</p></div>
    <div class="pagination pager" data-label="other"><a>Next page</a> <a>Birds</a></div></body></html>""",
]
