"""Reusable distributed building blocks: exact global positions, tiles and quantiles, the
order-grain rollups and the joined views most analyses start from."""
