"""The platform's business logic as pure DataFrame transformations.

Operators do not depend on storage paths, the system clock or random ids, so they produce the same
rows in batch jobs, streaming queries and retried tasks.
"""
