SELECT category, list({'good': good, 'sales_count': sales_count} ORDER BY place) AS products
FROM product_ranking GROUP BY category
