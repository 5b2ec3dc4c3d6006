SELECT category, place, good, sales_count FROM product_ranking
