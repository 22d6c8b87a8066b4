"""DataFrame-to-DataFrame building blocks.

Unless documented otherwise, ``ratings`` is a DataFrame of ``user_id``, ``recipe_id`` and
``rating`` with one row per user and recipe, as returned by ``operators.ratings.get_latest_ratings``.
"""
