SELECT $id(review_id) AS review_id,
       $id(order_id) AS order_id,
       $int(review_score) AS review_score,
       $text(review_comment_title) AS review_comment_title,
       $text(review_comment_message) AS review_comment_message,
       $time(review_creation_date) AS review_creation_date,
       $time(review_answer_timestamp) AS review_answer_timestamp
FROM raw_order_reviews
