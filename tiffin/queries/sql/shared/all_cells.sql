-- One row per source field of every raw row.
@cells('location', raw_location)
UNION ALL @cells('restaurant', raw_restaurant)
UNION ALL @cells('customer', raw_customer)
UNION ALL @cells('address', raw_address)
UNION ALL @cells('menu', raw_menu)
UNION ALL @cells('agent', raw_agent)
UNION ALL @cells('delivery', raw_delivery)
