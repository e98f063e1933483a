"""Jobs that maintain restaurants, menu categories, foods and the menus built from them."""
