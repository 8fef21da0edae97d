-- uses: receiver_geometry
SELECT game_id, play_id, receiver_count, pass_time, receiver_count = 1 AS one_receiver,
    receiver_count = 2 AS two_receivers, receiver_count > 2 AS three_plus_receivers, pass_time > 1 AS over_1s,
    pass_time < 4 AS under_4s,
    (over_1s AND under_4s AND three_plus_receivers AND pass_coord_area > 0 AND down = 1) IS TRUE AS narrow
FROM receiver_geometry
