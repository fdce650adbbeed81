-- The links to an actor whose name is known.
SELECT show_id, actor_id, actor_name FROM title_cast JOIN actors USING (actor_id) WHERE actor_name != 'Unknown'
