SELECT user_id, location, age FROM readers
