"""Algorithms on the bipartite graph of users and pools.

Every algorithm takes `members`, one row per `user_id` and `pool_id`, and passes messages through
the pools. The user-to-user graph is never built: one large pool would make it quadratic. Each
iteration is written to shared storage, so a lost executor costs at most one iteration.
"""
