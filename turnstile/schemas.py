"""Explicit schemas of the nested order exports and of the staged tables.

Money is decimal(18,2); ids are bigint; dates and times stay text until the
warehouse reads them.
"""

ADDRESS = ("struct<last_name:string,first_name:string,street1:string,street2:string,"
           "street3:string,city:string,postal_code:string,country_name:string>")
SEATS = "struct<seat_id:bigint,gate:string,stand:string,level:string,stairs:string,row:string,number:string>"
TICKET = ("struct<ticket_id:bigint,bar_code:string,category_id:bigint,session_id:bigint,"
          "amount:decimal(18,2),ticket_status_id:bigint,ticket_format_id:bigint,"
          f"seats:{SEATS},creation_date:string,amend_date:string>")
PRODUCT = ("struct<order_product_id:bigint,amount_excl_tax:decimal(18,2),amount_inc_tax:decimal(18,2),"
           "fidelity_points:bigint,show_code:string,product_price_id:bigint,product_type_id:bigint,"
           f"is_cancelled:boolean,tickets:array<{TICKET}>>")
CHARGE = "struct<charge_id:bigint,delivery_mode_id:bigint,amount:decimal(18,2)>"
PAYMENT = "struct<id:bigint,payment_type_id:bigint,date:string,amount:decimal(18,2),is_cancelled:boolean>"
ORDER = ("struct<order_id:bigint,event_id:bigint,order_status_id:bigint,channel_id:bigint,"
         "language:string,creation_date:string,validation_date:string,amend_date:string,"
         "validation_user:string,revision_user:string,is_secondary_market:boolean,"
         "has_related_orders:boolean,related_order_ids:array<bigint>,"
         "customer:struct<customer_id:bigint,external_id:string>,"
         f"delivery_address:{ADDRESS},invoice_address:{ADDRESS},"
         "external_references:struct<id:string,source:string>,"
         f"products:array<{PRODUCT}>,charges:array<{CHARGE}>,payments:array<{PAYMENT}>>")

SESSION = ("struct<id:bigint,competition_id:bigint,name:string,label:string,start_at:string,"
           "end_at:string,final_schedule_set:boolean,information:string,is_active:boolean,"
           "is_away:boolean,session_type_id:bigint,venue_id:bigint,home_team_id:bigint,"
           "secondary_market:string,trial_id:bigint>")
VENUE = "struct<id:bigint,code:string,name:string,label:string,capacity:bigint,information:string>"
EVENT = ("struct<id:bigint,code:string,name:string,label:string,start_date:string,end_date:string,"
         "year:string,event_type_code:string>")
COMPETITION = "struct<id:bigint,code:string,name:string,label:string>"
TEAM = "struct<id:bigint,name:string>"

# Side-loaded reference lists of a document, by name.
REFERENCE_LISTS = {
    "sessions": SESSION,
    "venues": VENUE,
    "events": EVENT,
    "competitions": COMPETITION,
    "teams": TEAM,
}
INCLUDED = "struct<" + ",".join(f"{k}:array<{v}>" for k, v in REFERENCE_LISTS.items()) + ">"

ORDERS_ARRAY = f"array<{ORDER}>"
DOCUMENT = f"struct<orders:{ORDERS_ARRAY},included:{INCLUDED}>"

