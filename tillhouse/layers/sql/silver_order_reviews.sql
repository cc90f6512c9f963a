SELECT trim($text(review_id), '"') AS review_id,
       trim($text(order_id), '"') AS order_id,
       $int(review_score) AS review_score,
       trim($text(review_comment_title), ' ') AS review_comment_title,
       trim($text(review_comment_message), ' ') AS review_comment_message,
       $written_time(review_creation_date)::DATE AS review_creation_date,
       date_trunc('second', $written_time(review_answer_timestamp) + INTERVAL 500 MILLISECONDS)
           AS review_answer_timestamp
FROM raw_order_reviews
