SELECT * FROM house_ratings
