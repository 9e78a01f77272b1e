SELECT menu_id, category FROM labelled_items WHERE NOT is_training
