"""Customer and kitchen models. All per-restaurant, per-food and per-user state is kept in DataFrames."""
