"""Rankings by sales and the best product of each category, against plain sorting of the warehouse's rows."""

from collections import defaultdict

from reviewlake import jobs


def test_sales_rankings_and_category_winners(spark, odd_dir):
    wh = jobs.warehouse(spark, odd_dir)
    products, ranks, stats = wh.products.collect(), defaultdict(list), {r.asin: r for r in wh.pstats.collect()}
    for r in wh.cat_ranks.collect():
        ranks[r.asin].append(r.sales_rank)
    text = lambda p: (p.asin, p.brand, p.title or "")
    price = lambda p: (p.price is not None, p.price or 0)
    row = lambda p: (p.asin, p.brand, p.title, p.price)

    sold = [(min(ranks[p.asin]), p) for p in products if ranks[p.asin]]
    for found, sign in ((jobs.best_selling_products, 1), (jobs.worst_selling_products, -1)):
        expected = sorted(sold, key=lambda x: (sign * x[0], price(x[1]), text(x[1])))
        got = sorted(found(spark, odd_dir).select("position", "sales_rank", "asin", "brand", "title", "price").collect())
        assert [tuple(r) for r in got] == [(i, rank, *row(p)) for i, (rank, p) in enumerate(expected, 1)]

    members = defaultdict(set)
    for r in wh.cats.collect():
        members[r.asin].add(r.product_category)
    rated, selling = defaultdict(list), defaultdict(list)
    for p in products:
        for category in members[p.asin]:
            rated[category].append(((-stats[p.asin].avg_rating, -stats[p.asin].review_count, text(p)), row(p)))
            if ranks[p.asin]:
                selling[category].append(((min(ranks[p.asin]), price(p), text(p)), (min(ranks[p.asin]), *row(p))))
    best = jobs.best_rated_per_category(spark, odd_dir).select("product_category", "asin", "brand", "title", "price").collect()
    assert {r[0]: tuple(r[1:]) for r in best} == {c: min(rows, key=lambda x: x[0])[1] for c, rows in rated.items()}
    best = jobs.best_selling_per_category(spark, odd_dir).select("product_category", "sales_rank", "asin", "brand", "title", "price").collect()
    assert {r[0]: tuple(r[1:]) for r in best} == {c: min(rows, key=lambda x: x[0])[1] for c, rows in selling.items()}
