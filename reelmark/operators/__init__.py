"""DataFrame-to-DataFrame transformations.

Operators share these argument names: ``raw`` is the unprocessed ratings, ``ratings`` the cleaned
ratings, ``totals`` the rating count and sum per movie, ``by_genre`` the result of
`genres.explode_ratings_by_genre`, and ``movies`` the catalog. An operator may scan ``ratings`` more
than once, so pass a materialized table such as the silver table.
"""
