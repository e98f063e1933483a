-- The moves that an order may make.
SELECT * FROM (VALUES
    ('PLACED', 'ACCEPTED'), ('ACCEPTED', 'IN_PROGRESS'), ('IN_PROGRESS', 'READY'), ('READY', 'COMPLETED'),
    ('PLACED', 'CANCELLED'), ('ACCEPTED', 'CANCELLED'), ('IN_PROGRESS', 'CANCELLED'), ('READY', 'CANCELLED')
) AS moves (origin, target)
