"""Marketing attribution analytics on Spark.

From site visits, CRM leads and daily ad spend, the jobs credit leads to each
visitor's last paid click, report daily campaign funnels with cost and revenue,
measure how long visitors take to become leads, and set organic traffic
against spend.  Every job is a lazy DataFrame plan; see ``clickcredit.jobs``.
"""
